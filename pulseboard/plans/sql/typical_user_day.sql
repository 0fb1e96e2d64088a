-- Mean and median views, likes and messages per active user-day.
WITH u AS (
  SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS day, CAST(action = 'view' AS INT) AS v,
         CAST(action = 'like' AS INT) AS l, 0 AS m FROM feed_actions
  UNION ALL
  SELECT user_id, CAST(timezone('UTC', time) AS DATE), 0, 0, CAST(reciever_id IS NOT NULL AS INT) FROM message_actions),
ud AS (SELECT user_id, day, CAST(coalesce(sum(v), 0) AS DOUBLE) AS views, CAST(coalesce(sum(l), 0) AS DOUBLE) AS likes,
              CAST(coalesce(sum(m), 0) AS DOUBLE) AS messages FROM u GROUP BY 1, 2)
SELECT 'views' AS measure, CAST(count(*) AS BIGINT) AS user_days, avg(views) AS mean, quantile_cont(views, 0.5) AS median FROM ud
UNION ALL SELECT 'likes', CAST(count(*) AS BIGINT), avg(likes), quantile_cont(likes, 0.5) FROM ud
UNION ALL SELECT 'messages', CAST(count(*) AS BIGINT), avg(messages), quantile_cont(messages, 0.5) FROM ud
