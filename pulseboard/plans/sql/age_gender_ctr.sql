-- Treatment users of the first A/B experiment: count and mean CTR per (age, gender) profile they ever had.
WITH e AS (SELECT * FROM experiments WHERE kind = 'ab' ORDER BY start_date, experiment LIMIT 1),
     uc AS (SELECT user_id, CAST(count_if(action IS NOT DISTINCT FROM 'like') AS DOUBLE) / nullif(count_if(action IS NOT DISTINCT FROM 'view'), 0) AS ctr
            FROM feed_actions f, e WHERE f.exp_group = e.treatment_group
             AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN e.start_date AND e.end_date GROUP BY 1),
     p AS (SELECT DISTINCT user_id, age, gender FROM feed_actions)
SELECT age, gender, CAST(count(*) AS BIGINT) AS users, avg(ctr) AS mean_ctr
FROM uc JOIN p USING (user_id) WHERE ctr IS NOT NULL GROUP BY 1, 2
