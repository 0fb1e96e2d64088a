-- Yesterday's six KPIs against the day before and a week before; CTR changes are differences.
WITH f AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, post_id, action FROM feed_actions),
     a AS (SELECT max(day) + 1 AS as_of FROM f),
     d AS (
       SELECT day, count(DISTINCT post_id) AS posts, count_if(action IS NOT DISTINCT FROM 'view') AS views,
              count_if(action IS NOT DISTINCT FROM 'like') AS likes, count(DISTINCT user_id) AS dau
       FROM f, a WHERE day BETWEEN as_of - 8 AND as_of - 1 GROUP BY day),
     k AS (
       SELECT day, CAST(dau AS DOUBLE) AS dau, CAST(views AS DOUBLE) AS views, CAST(likes AS DOUBLE) AS likes,
              round_even(CAST(likes AS DOUBLE) / nullif(views, 0) * 10000, 0) / 10000 AS ctr,
              CAST(likes AS DOUBLE) / nullif(dau, 0) AS likes_per_user,
              CAST(likes AS DOUBLE) / nullif(posts, 0) AS likes_per_post
       FROM d),
     l AS (
       SELECT day, 'dau' AS metric, dau AS v FROM k UNION ALL SELECT day, 'views', views FROM k
       UNION ALL SELECT day, 'likes', likes FROM k UNION ALL SELECT day, 'ctr', ctr FROM k
       UNION ALL SELECT day, 'likes_per_user', likes_per_user FROM k
       UNION ALL SELECT day, 'likes_per_post', likes_per_post FROM k),
     m AS (
       SELECT metric,
              max(v) FILTER (WHERE day = as_of - 1) AS value,
              max(v) FILTER (WHERE day = as_of - 2) AS prev_day,
              max(v) FILTER (WHERE day = as_of - 8) AS prev_week
       FROM l, a GROUP BY metric)
SELECT metric, value, prev_day, prev_week,
       CASE WHEN metric = 'ctr' THEN value - prev_day ELSE (value - prev_day) / nullif(prev_day, 0) END AS day_change,
       CASE WHEN metric = 'ctr' THEN value - prev_week ELSE (value - prev_week) / nullif(prev_week, 0) END AS week_change
FROM m
