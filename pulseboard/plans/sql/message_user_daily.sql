-- Messages sent and received on the last feed event day by users who did both, with sender profiles.
WITH m AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM message_actions),
     d AS (SELECT max(CAST(timezone('UTC', time) AS DATE)) AS day FROM feed_actions),
     r AS (SELECT m.* FROM m JOIN d ON m.day = d.day),
     s AS (SELECT user_id, day AS event_date, count(reciever_id) AS messages_sent,
                  count(DISTINCT reciever_id) AS users_sent FROM r GROUP BY 1, 2),
     v AS (SELECT reciever_id AS user_id, day AS event_date, count(*) AS messages_received,
                  count(DISTINCT user_id) AS users_received FROM r WHERE reciever_id IS NOT NULL GROUP BY 1, 2),
     p AS (SELECT DISTINCT user_id, CASE WHEN gender IS NULL THEN NULL WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender,
                  age, os FROM message_actions)
SELECT s.user_id, s.event_date, p.gender, p.age, p.os, CAST(messages_sent AS BIGINT) AS messages_sent,
       CAST(users_sent AS BIGINT) AS users_sent, CAST(messages_received AS BIGINT) AS messages_received,
       CAST(users_received AS BIGINT) AS users_received
FROM s JOIN v ON s.user_id = v.user_id AND s.event_date = v.event_date JOIN p ON p.user_id = s.user_id
