-- Mean daily users, events, views and likes per weekday, Monday 0.
WITH d AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(DISTINCT user_id) AS users, count(*) AS events,
         count_if(action IS NOT DISTINCT FROM 'view') AS views, count_if(action IS NOT DISTINCT FROM 'like') AS likes
  FROM feed_actions GROUP BY 1)
SELECT CAST(isodow(day) - 1 AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS days,
       avg(users) AS mean_users, avg(events) AS mean_events, avg(views) AS mean_views, avg(likes) AS mean_likes
FROM d GROUP BY 1
