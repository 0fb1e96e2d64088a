-- Feed KPIs for the eight days before as_of, where as_of is the day after the last event day.
WITH f AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, post_id, action FROM feed_actions),
     a AS (SELECT max(day) + 1 AS as_of FROM f),
     d AS (
       SELECT day, CAST(count(DISTINCT post_id) AS BIGINT) AS posts,
              CAST(count_if(action IS NOT DISTINCT FROM 'view') AS BIGINT) AS views,
              CAST(count_if(action IS NOT DISTINCT FROM 'like') AS BIGINT) AS likes,
              CAST(count(DISTINCT user_id) AS BIGINT) AS dau
       FROM f, a WHERE day BETWEEN as_of - 8 AND as_of - 1 GROUP BY day)
SELECT day, posts, views, likes,
       round_even(CAST(likes AS DOUBLE) / nullif(views, 0) * 10000, 0) / 10000 AS ctr, dau
FROM d ORDER BY day
