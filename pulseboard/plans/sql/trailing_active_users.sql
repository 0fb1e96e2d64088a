-- Distinct feed users of each day and of the 7 and 30 days that end with it.
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM feed_actions),
     days AS (SELECT DISTINCT day FROM d)
SELECT days.day, count(DISTINCT user_id) FILTER (WHERE d.day = days.day) AS users_1,
       count(DISTINCT user_id) FILTER (WHERE d.day > days.day - 7) AS users_7, count(DISTINCT user_id) AS users_30
FROM days JOIN d ON d.day BETWEEN days.day - 29 AND days.day GROUP BY 1
