-- Feed activity per 15-minute UTC bucket over the whole table.
SELECT t15, CAST(t15 AS DATE) AS day, strftime(t15, '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count_if(action IS NOT DISTINCT FROM 'view') AS BIGINT) AS views,
       CAST(count_if(action IS NOT DISTINCT FROM 'like') AS BIGINT) AS likes
FROM (SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', time)) AS t15, user_id, action FROM feed_actions)
GROUP BY t15
