-- Organic minus ads retention in percentage points per cohort, and the mean over cohorts.
WITH u AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS date, source FROM feed_actions),
     s AS (SELECT user_id, min(date) AS start_date FROM u GROUP BY user_id),
     a AS (SELECT max(date) + 1 AS as_of FROM u),
     ca AS (SELECT source, start_date, date, count(*) AS active_users
            FROM u JOIN s USING (user_id), a
            WHERE start_date >= as_of - 20 AND source IN ('ads', 'organic') GROUP BY 1, 2, 3),
     rr AS (SELECT *, CAST(date - start_date + 1 AS INTEGER) AS day_of_using,
                   CAST(active_users AS DOUBLE) / max(active_users) FILTER (WHERE date = start_date)
                       OVER (PARTITION BY source, start_date) AS retention
            FROM ca),
     c AS (SELECT start_date, day_of_using,
                  max(retention) FILTER (WHERE source = 'organic') AS o,
                  max(retention) FILTER (WHERE source = 'ads') AS d
           FROM rr GROUP BY 1, 2),
     g AS (SELECT start_date, avg((o - d) * 100.0) AS mean_gap, count(*) AS cells
           FROM c WHERE o IS NOT NULL AND d IS NOT NULL GROUP BY 1)
SELECT start_date, mean_gap, CAST(cells AS BIGINT) AS cells FROM g
UNION ALL SELECT NULL, avg(mean_gap), CAST(sum(cells) AS BIGINT) FROM g HAVING count(*) > 0
