-- Likes, views and CTR per experiment, group and user inside each experiment's window.
WITH arms AS (SELECT experiment, start_date, end_date, control_group AS exp_group, 'control' AS role FROM experiments
              UNION ALL SELECT experiment, start_date, end_date, treatment_group, 'treatment' FROM experiments),
     uc AS (SELECT experiment, a.exp_group, role, user_id, count_if(action IS NOT DISTINCT FROM 'like') AS likes, count_if(action IS NOT DISTINCT FROM 'view') AS views
            FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group
             AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN a.start_date AND a.end_date
            GROUP BY 1, 2, 3, 4),
     u AS (SELECT *, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr FROM uc)
SELECT experiment, exp_group, user_id, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views, ctr FROM u
