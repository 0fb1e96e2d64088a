-- Weekly feed overview after the dashboard filters: os iOS or Android, gender 0 or 1.
SELECT period_start, CAST(count_if(action IS NOT DISTINCT FROM 'view') AS BIGINT) AS views,
       CAST(count_if(action IS NOT DISTINCT FROM 'like') AS BIGINT) AS likes,
       CAST(count_if(action IS NOT DISTINCT FROM 'like') AS DOUBLE) / nullif(count_if(action IS NOT DISTINCT FROM 'view'), 0) AS ctr,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM (SELECT CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS period_start, user_id, action
      FROM feed_actions WHERE os IN ('iOS', 'Android') AND gender IN (0, 1))
GROUP BY ROLLUP (period_start)
