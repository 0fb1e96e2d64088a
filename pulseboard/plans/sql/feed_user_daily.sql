-- Likes and views per user on the last event day, one row per labelled profile over all history.
WITH f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
     d AS (SELECT max(day) AS day FROM f),
     c AS (SELECT user_id, f.day AS event_date, count_if(action IS NOT DISTINCT FROM 'like') AS likes, count_if(action IS NOT DISTINCT FROM 'view') AS views
           FROM f JOIN d ON f.day = d.day GROUP BY 1, 2),
     p AS (SELECT DISTINCT user_id, CASE WHEN gender IS NULL THEN NULL WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender,
                  age, os FROM feed_actions)
SELECT c.user_id, event_date, gender, age, os, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views
FROM c JOIN p USING (user_id)
