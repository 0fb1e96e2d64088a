-- Linearized likes per user over the first A/B experiment's dates, baseline pooled over every group.
WITH e AS (SELECT start_date, end_date FROM experiments WHERE kind = 'ab' ORDER BY start_date, experiment LIMIT 1),
     uc AS (SELECT exp_group, user_id, count_if(action IS NOT DISTINCT FROM 'like') AS likes, count_if(action IS NOT DISTINCT FROM 'view') AS views
            FROM feed_actions, e WHERE exp_group IS NOT NULL
             AND CAST(timezone('UTC', time) AS DATE) BETWEEN e.start_date AND e.end_date GROUP BY 1, 2),
     bl AS (SELECT CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS baseline_ctr FROM uc),
     lin AS (SELECT exp_group, user_id, likes, views, baseline_ctr, likes - baseline_ctr * views AS linearized FROM uc, bl)
SELECT exp_group, user_id, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views, baseline_ctr, linearized FROM lin
