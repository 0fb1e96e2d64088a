-- The report rows of the last event day: six measure sums per OS, gender label and age ('unknown' for null).
WITH f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
     m AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM message_actions),
     d AS (SELECT max(day) AS day FROM f),
     fp AS (SELECT DISTINCT user_id, CASE WHEN gender IS NULL THEN NULL WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender,
                   age, os FROM feed_actions),
     mp AS (SELECT DISTINCT user_id, CASE WHEN gender IS NULL THEN NULL WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender,
                   age, os FROM message_actions),
     fc AS (SELECT user_id, f.day AS event_date, count_if(action IS NOT DISTINCT FROM 'like') AS likes, count_if(action IS NOT DISTINCT FROM 'view') AS views
            FROM f JOIN d ON f.day = d.day GROUP BY 1, 2),
     fu AS (SELECT fc.*, fp.gender, fp.age, fp.os FROM fc JOIN fp USING (user_id)),
     r AS (SELECT m.* FROM m JOIN d ON m.day = d.day),
     s AS (SELECT user_id, day AS event_date, count(reciever_id) AS messages_sent,
                  count(DISTINCT reciever_id) AS users_sent FROM r GROUP BY 1, 2),
     v AS (SELECT reciever_id AS user_id, day AS event_date, count(*) AS messages_received,
                  count(DISTINCT user_id) AS users_received FROM r WHERE reciever_id IS NOT NULL GROUP BY 1, 2),
     mu AS (SELECT s.user_id, s.event_date, mp.gender, mp.age, mp.os, messages_sent, users_sent, messages_received, users_received
            FROM s JOIN v ON s.user_id = v.user_id AND s.event_date = v.event_date JOIN mp ON mp.user_id = s.user_id),
     a AS (SELECT user_id, event_date, gender, age, os, sum(likes) AS likes, sum(views) AS views,
                  sum(messages_sent) AS messages_sent, sum(users_sent) AS users_sent,
                  sum(messages_received) AS messages_received, sum(users_received) AS users_received
           FROM (SELECT user_id, event_date, gender, age, os, likes, views, 0 AS messages_sent, 0 AS users_sent,
                        0 AS messages_received, 0 AS users_received FROM fu
                 UNION ALL
                 SELECT user_id, event_date, gender, age, os, 0, 0, messages_sent, users_sent, messages_received, users_received
                 FROM mu)
           GROUP BY user_id, event_date, gender, age, os),
     st AS (SELECT event_date, 'os' AS dimension, coalesce(os, 'unknown') AS dimension_value, * EXCLUDE (event_date) FROM a
            UNION ALL SELECT event_date, 'gender', coalesce(gender, 'unknown'), * EXCLUDE (event_date) FROM a
            UNION ALL SELECT event_date, 'age', coalesce(CAST(age AS VARCHAR), 'unknown'), * EXCLUDE (event_date) FROM a)
SELECT event_date, dimension, dimension_value, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(users_sent) AS BIGINT) AS users_sent,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(users_received) AS BIGINT) AS users_received
FROM st GROUP BY 1, 2, 3
