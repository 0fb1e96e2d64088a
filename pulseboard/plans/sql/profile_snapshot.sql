-- Every distinct profile of a user per service, with its first and last day.
SELECT 'feed' AS service, user_id, gender, age, os, CAST(min(timezone('UTC', time)) AS DATE) AS first_day, CAST(max(timezone('UTC', time)) AS DATE) AS last_day
FROM feed_actions GROUP BY ALL
UNION ALL
SELECT 'messenger', user_id, gender, age, os, CAST(min(timezone('UTC', time)) AS DATE), CAST(max(timezone('UTC', time)) AS DATE)
FROM message_actions GROUP BY ALL
