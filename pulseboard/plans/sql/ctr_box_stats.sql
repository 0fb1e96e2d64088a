-- Box-plot statistics of user CTR per experiment and group.
WITH arms AS (SELECT experiment, start_date, end_date, control_group AS exp_group, 'control' AS role FROM experiments
              UNION ALL SELECT experiment, start_date, end_date, treatment_group, 'treatment' FROM experiments),
     uc AS (SELECT experiment, a.exp_group, role, user_id, count_if(action IS NOT DISTINCT FROM 'like') AS likes, count_if(action IS NOT DISTINCT FROM 'view') AS views
            FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group
             AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN a.start_date AND a.end_date
            GROUP BY 1, 2, 3, 4),
     u AS (SELECT *, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr FROM uc),
     qs AS (SELECT experiment, exp_group, quantile_cont(ctr, 0.25) AS q1, quantile_cont(ctr, 0.5) AS median,
                   quantile_cont(ctr, 0.75) AS q3 FROM u WHERE ctr IS NOT NULL GROUP BY 1, 2)
SELECT experiment, exp_group, CAST(count(*) AS BIGINT) AS users, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3,
       min(ctr) FILTER (WHERE ctr >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(ctr) FILTER (WHERE ctr <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CAST(count_if(ctr < q1 - 1.5 * (q3 - q1) OR ctr > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM u JOIN qs USING (experiment, exp_group) WHERE ctr IS NOT NULL GROUP BY 1, 2
