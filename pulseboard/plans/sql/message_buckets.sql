-- Messenger activity per 15-minute UTC bucket over the whole table.
SELECT t15, CAST(t15 AS DATE) AS day, strftime(t15, '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(reciever_id) AS BIGINT) AS messages_sent
FROM (SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', time)) AS t15, user_id, reciever_id FROM message_actions)
GROUP BY t15
