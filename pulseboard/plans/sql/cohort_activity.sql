-- Active users per source, first-seen date and date, for cohorts of the 20 days before as_of.
WITH u AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS date, source FROM feed_actions),
     s AS (SELECT user_id, min(date) AS start_date FROM u GROUP BY user_id),
     a AS (SELECT max(date) + 1 AS as_of FROM u),
     ca AS (SELECT source, start_date, date, count(*) AS active_users
            FROM u JOIN s USING (user_id), a
            WHERE start_date >= as_of - 20 AND source IN ('ads', 'organic') GROUP BY 1, 2, 3),
     rr AS (SELECT *, CAST(date - start_date + 1 AS INTEGER) AS day_of_using,
                   CAST(active_users AS DOUBLE) / max(active_users) FILTER (WHERE date = start_date)
                       OVER (PARTITION BY source, start_date) AS retention
            FROM ca)
SELECT source, start_date, date, CAST(active_users AS BIGINT) AS active_users FROM ca
