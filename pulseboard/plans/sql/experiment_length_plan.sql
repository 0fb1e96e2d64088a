-- Users, mean and variance of user CTR from each day to the last, and the change that two of five groups could detect.
WITH f AS (SELECT user_id, action, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
     d AS (SELECT DISTINCT day AS start_date FROM f),
     u AS (SELECT start_date, user_id, count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
           FROM d JOIN f ON day >= start_date GROUP BY 1, 2)
SELECT start_date, CAST((SELECT max(day) FROM f) - start_date + 1 AS INTEGER) AS days, count(ctr) AS users, avg(ctr) AS mean_ctr, var_samp(ctr) AS variance,
       (1.959964 + 0.841621) * sqrt(2 * var_samp(ctr) / (count(ctr) / 5)) AS detectable_change
FROM u GROUP BY 1
