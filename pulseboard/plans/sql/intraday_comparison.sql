-- Per 15-minute bucket of the last event day, with the same bucket one and seven days earlier.
WITH f AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day,
                  strftime(time_bucket(INTERVAL '15 minutes', timezone('UTC', time)), '%H:%M') AS hm,
                  user_id, post_id, action FROM feed_actions),
     d AS (SELECT max(day) AS d FROM f),
     b AS (SELECT day, hm, count(*) AS events, count_if(action IS NOT DISTINCT FROM 'view') AS views, count_if(action IS NOT DISTINCT FROM 'like') AS likes,
                  count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts,
                  CAST(count_if(action IS NOT DISTINCT FROM 'like') AS DOUBLE) / nullif(count_if(action IS NOT DISTINCT FROM 'view'), 0) AS ctr
           FROM f, d WHERE day IN (d.d, d.d - 1, d.d - 7) GROUP BY 1, 2)
SELECT t.hm, CAST(t.events AS BIGINT) AS events, CAST(t.views AS BIGINT) AS views, CAST(t.likes AS BIGINT) AS likes,
       CAST(t.users AS BIGINT) AS users, CAST(t.posts AS BIGINT) AS posts, t.ctr,
       CAST(y.views AS BIGINT) AS views_1d, CAST(y.users AS BIGINT) AS users_1d, y.ctr AS ctr_1d,
       CAST(w.views AS BIGINT) AS views_7d, CAST(w.users AS BIGINT) AS users_7d, w.ctr AS ctr_7d
FROM d JOIN b t ON t.day = d.d
LEFT JOIN b y ON y.day = d.d - 1 AND y.hm = t.hm
LEFT JOIN b w ON w.day = d.d - 7 AND w.hm = t.hm
