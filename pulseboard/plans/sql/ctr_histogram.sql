-- 50-bin histogram of user CTR per experiment and group over the experiment's shared range.
WITH arms AS (SELECT experiment, start_date, end_date, control_group AS exp_group, 'control' AS role FROM experiments
              UNION ALL SELECT experiment, start_date, end_date, treatment_group, 'treatment' FROM experiments),
     uc AS (SELECT experiment, a.exp_group, role, user_id, count_if(action IS NOT DISTINCT FROM 'like') AS likes, count_if(action IS NOT DISTINCT FROM 'view') AS views
            FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group
             AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN a.start_date AND a.end_date
            GROUP BY 1, 2, 3, 4),
     u AS (SELECT *, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr FROM uc),
     v AS (SELECT * FROM u WHERE ctr IS NOT NULL),
     rg AS (SELECT experiment, min(ctr) AS lo, max(ctr) AS hi FROM v GROUP BY 1),
     b AS (SELECT v.experiment, exp_group,
                  CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((ctr - lo) / ((hi - lo) / 50.0)), 49) END AS INTEGER) AS bin
           FROM v JOIN rg USING (experiment)),
     c AS (SELECT experiment, exp_group, bin, count(*) AS users FROM b GROUP BY 1, 2, 3),
     g AS (SELECT experiment, exp_group, avg(ctr) AS group_mean FROM v GROUP BY 1, 2),
     grid AS (SELECT g.*, lo, hi, CAST(bins.range AS INTEGER) AS bin FROM g JOIN rg USING (experiment), range(0, 50) bins)
SELECT grid.experiment, grid.exp_group, grid.bin, lo + grid.bin * ((hi - lo) / 50.0) AS bin_low,
       lo + (grid.bin + 1) * ((hi - lo) / 50.0) AS bin_high, CAST(coalesce(c.users, 0) AS BIGINT) AS users, group_mean
FROM grid LEFT JOIN c USING (experiment, exp_group, bin)
