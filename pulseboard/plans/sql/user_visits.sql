-- Visits to either service, split where a user does nothing for more than 30 minutes.
WITH e AS (SELECT user_id, timezone('UTC', time) AS time, action, post_id, NULL AS reciever_id FROM feed_actions
           UNION ALL SELECT user_id, timezone('UTC', time), NULL, NULL, reciever_id FROM message_actions),
     g AS (SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTES AS fresh FROM e),
     v AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM g)
SELECT user_id, min(time) AS visit_start, max(time) AS visit_end, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes, count(DISTINCT post_id) AS posts, count(reciever_id) AS messages_sent
FROM v GROUP BY user_id, visit
