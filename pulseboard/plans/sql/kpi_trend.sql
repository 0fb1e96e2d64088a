-- The four plotted report series per day in long form, labelled dd/MM/yyyy.
WITH f AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, post_id, action FROM feed_actions),
     a AS (SELECT max(day) + 1 AS as_of FROM f),
     d AS (
       SELECT day, count_if(action IS NOT DISTINCT FROM 'view') AS views, count_if(action IS NOT DISTINCT FROM 'like') AS likes,
              count(DISTINCT user_id) AS dau
       FROM f, a WHERE day BETWEEN as_of - 8 AND as_of - 1 GROUP BY day),
     k AS (SELECT *, round_even(CAST(likes AS DOUBLE) / nullif(views, 0) * 10000, 0) / 10000 AS ctr FROM d)
SELECT day, 'views' AS series, CAST(views AS DOUBLE) AS value, strftime(day, '%d/%m/%Y') AS label FROM k
UNION ALL SELECT day, 'likes', CAST(likes AS DOUBLE), strftime(day, '%d/%m/%Y') FROM k
UNION ALL SELECT day, 'ctr_pct', ctr * 100.0, strftime(day, '%d/%m/%Y') FROM k
UNION ALL SELECT day, 'dau', CAST(dau AS DOUBLE), strftime(day, '%d/%m/%Y') FROM k
