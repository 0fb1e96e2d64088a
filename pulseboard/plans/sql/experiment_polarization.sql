-- Users whose CTR rose and fell against equally many days before the experiment, per group.
WITH arms AS (SELECT experiment, control_group AS exp_group, start_date, end_date FROM experiments
              UNION SELECT experiment, treatment_group, start_date, end_date FROM experiments),
     f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
     u AS (SELECT experiment, a.exp_group, user_id,
                  count(*) FILTER (WHERE action = 'like' AND day >= start_date) / nullif(count(*) FILTER (WHERE action = 'view' AND day >= start_date), 0)
                  - count(*) FILTER (WHERE action = 'like' AND day < start_date) / nullif(count(*) FILTER (WHERE action = 'view' AND day < start_date), 0) AS change
           FROM arms a JOIN f ON f.exp_group = a.exp_group AND day BETWEEN start_date - CAST(end_date - start_date + 1 AS INTEGER) AND end_date GROUP BY ALL)
SELECT experiment, exp_group, count(change) AS users, count(*) FILTER (WHERE change > 0) AS risen, count(*) FILTER (WHERE change < 0) AS fallen,
       count(*) FILTER (WHERE change = 0) AS unchanged, avg(change) AS mean_change, quantile_cont(change, 0.25) AS q1, quantile_cont(change, 0.5) AS median,
       quantile_cont(change, 0.75) AS q3
FROM arms LEFT JOIN u USING (experiment, exp_group) GROUP BY 1, 2
