-- Daily feed views, likes, CTR and exact users, plus a whole-table total row.
SELECT period_start, CAST(count_if(action IS NOT DISTINCT FROM 'view') AS BIGINT) AS views,
       CAST(count_if(action IS NOT DISTINCT FROM 'like') AS BIGINT) AS likes,
       CAST(count_if(action IS NOT DISTINCT FROM 'like') AS DOUBLE) / nullif(count_if(action IS NOT DISTINCT FROM 'view'), 0) AS ctr,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM (SELECT CAST(timezone('UTC', time) AS DATE) AS period_start, user_id, action FROM feed_actions)
GROUP BY ROLLUP (period_start)
