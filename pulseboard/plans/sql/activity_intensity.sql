-- Daily views, likes, messages sent and active users, in total and per active user.
WITH u AS (
  SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS day, CAST(action = 'view' AS INT) AS v,
         CAST(action = 'like' AS INT) AS l, 0 AS m FROM feed_actions
  UNION ALL
  SELECT user_id, CAST(timezone('UTC', time) AS DATE), 0, 0, CAST(reciever_id IS NOT NULL AS INT) FROM message_actions),
ud AS (SELECT user_id, day, coalesce(sum(v), 0) AS views, coalesce(sum(l), 0) AS likes, coalesce(sum(m), 0) AS messages
       FROM u GROUP BY 1, 2),
d AS (SELECT day, sum(views) AS views, sum(likes) AS likes, sum(messages) AS messages_sent, count(*) AS active_users
      FROM ud GROUP BY day)
SELECT day, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       CAST(messages_sent AS BIGINT) AS messages_sent, CAST(active_users AS BIGINT) AS active_users,
       CAST(views AS DOUBLE) / active_users AS views_per_user,
       CAST(likes AS DOUBLE) / active_users AS likes_per_user,
       CAST(messages_sent AS DOUBLE) / active_users AS messages_per_user
FROM d
