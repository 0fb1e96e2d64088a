-- Mann-Whitney test of per-user CTR per experiment, normal approximation; p by Simpson's rule.
WITH arms AS (SELECT experiment, start_date, end_date, control_group AS exp_group, 'control' AS role FROM experiments
              UNION ALL SELECT experiment, start_date, end_date, treatment_group, 'treatment' FROM experiments),
     uc AS (SELECT experiment, a.exp_group, role, user_id, count_if(action IS NOT DISTINCT FROM 'like') AS likes, count_if(action IS NOT DISTINCT FROM 'view') AS views
            FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group
             AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN a.start_date AND a.end_date
            GROUP BY 1, 2, 3, 4),
     u AS (SELECT *, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr FROM uc),
     vc AS (SELECT experiment, ctr, count_if(role = 'control') AS ca, count_if(role = 'treatment') AS cb
            FROM u WHERE ctr IS NOT NULL GROUP BY 1, 2),
     rk AS (SELECT *, coalesce(sum(cb) OVER (PARTITION BY experiment ORDER BY ctr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM vc),
     agg AS (SELECT experiment, sum(ca) AS na, sum(cb) AS nb, sum(ca * (below + cb / 2.0)) AS uc,
                    sum(pow(CAST(ca + cb AS DOUBLE), 3) - (ca + cb)) AS ties FROM rk GROUP BY experiment),
     zz AS (SELECT *, CAST(na AS DOUBLE) * nb / 12.0 * ((na + nb) + 1.0 - ties / ((na + nb) * (na + nb - 1.0))) AS var FROM agg),
     z2 AS (SELECT *, CASE WHEN na > 0 AND nb > 0 AND var > 0 THEN (abs(uc - na * nb / 2.0) - 0.5) / sqrt(var) END AS z FROM zz),
     steps AS (SELECT i, CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w FROM range(0, 2001) r(i)),
     zp AS (SELECT experiment, 1 - sqrt(2 / pi()) * sum(w * exp(-pow(i * z / 2000, 2) / 2)) * z / 2000 / 3 AS p
            FROM z2, steps WHERE z IS NOT NULL GROUP BY experiment, z)
SELECT experiment, CAST(na AS BIGINT) AS n_control, CAST(nb AS BIGINT) AS n_treatment,
       CASE WHEN z IS NOT NULL THEN CAST(uc AS DOUBLE) END AS u_control, z,
       least(greatest(p, 0.0), 1.0) AS p_value, coalesce(least(greatest(p, 0.0), 1.0) <= 0.05, false) AS reject
FROM z2 LEFT JOIN zp USING (experiment)
