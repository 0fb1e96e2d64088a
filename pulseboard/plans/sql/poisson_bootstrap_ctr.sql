-- Poisson(1) bootstrap of pooled CTR per group, 2000 replicates, draws from md5 of 'seed:replicate:group:user'.
WITH arms AS (SELECT experiment, start_date, end_date, control_group AS exp_group, 'control' AS role FROM experiments
              UNION ALL SELECT experiment, start_date, end_date, treatment_group, 'treatment' FROM experiments),
     uc AS (SELECT experiment, a.exp_group, role, user_id, count_if(action IS NOT DISTINCT FROM 'like') AS likes, count_if(action IS NOT DISTINCT FROM 'view') AS views
            FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group
             AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN a.start_date AND a.end_date
            GROUP BY 1, 2, 3, 4),
     u AS (SELECT *, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr FROM uc),
     r AS (SELECT u.*, rep.replicate FROM u, (SELECT CAST(range AS INTEGER) AS replicate FROM range(1, 2001)) rep),
     d AS (SELECT *, CAST(('0x' || substr(md5('42:' || replicate || ':' || exp_group || ':' || user_id), 1, 15)) AS BIGINT)
                      / pow(2, 60) AS uu FROM r),
     w AS (SELECT *, CAST(uu >= 0.3678794412 AS INT) + CAST(uu >= 0.7357588823 AS INT) + CAST(uu >= 0.9196986029 AS INT)
                     + CAST(uu >= 0.9810118431 AS INT) + CAST(uu >= 0.9963401532 AS INT) + CAST(uu >= 0.9994058152 AS INT)
                     + CAST(uu >= 0.9999167589 AS INT) + CAST(uu >= 0.9999897508 AS INT) + CAST(uu >= 0.9999988748 AS INT)
                     + CAST(uu >= 0.9999998886 AS INT) AS wt FROM d)
SELECT experiment, exp_group, replicate, CAST(sum(wt * likes) AS DOUBLE) / nullif(sum(wt * views), 0) AS ctr
FROM w GROUP BY 1, 2, 3
