-- Cohort by day-of-use table of active users for days 1 to 21; empty cells stay null.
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
SELECT source, start_date,
       CAST(max(active_users) FILTER (WHERE day_of_using = 1) AS BIGINT) AS d1,
       CAST(max(active_users) FILTER (WHERE day_of_using = 2) AS BIGINT) AS d2,
       CAST(max(active_users) FILTER (WHERE day_of_using = 3) AS BIGINT) AS d3,
       CAST(max(active_users) FILTER (WHERE day_of_using = 4) AS BIGINT) AS d4,
       CAST(max(active_users) FILTER (WHERE day_of_using = 5) AS BIGINT) AS d5,
       CAST(max(active_users) FILTER (WHERE day_of_using = 6) AS BIGINT) AS d6,
       CAST(max(active_users) FILTER (WHERE day_of_using = 7) AS BIGINT) AS d7,
       CAST(max(active_users) FILTER (WHERE day_of_using = 8) AS BIGINT) AS d8,
       CAST(max(active_users) FILTER (WHERE day_of_using = 9) AS BIGINT) AS d9,
       CAST(max(active_users) FILTER (WHERE day_of_using = 10) AS BIGINT) AS d10,
       CAST(max(active_users) FILTER (WHERE day_of_using = 11) AS BIGINT) AS d11,
       CAST(max(active_users) FILTER (WHERE day_of_using = 12) AS BIGINT) AS d12,
       CAST(max(active_users) FILTER (WHERE day_of_using = 13) AS BIGINT) AS d13,
       CAST(max(active_users) FILTER (WHERE day_of_using = 14) AS BIGINT) AS d14,
       CAST(max(active_users) FILTER (WHERE day_of_using = 15) AS BIGINT) AS d15,
       CAST(max(active_users) FILTER (WHERE day_of_using = 16) AS BIGINT) AS d16,
       CAST(max(active_users) FILTER (WHERE day_of_using = 17) AS BIGINT) AS d17,
       CAST(max(active_users) FILTER (WHERE day_of_using = 18) AS BIGINT) AS d18,
       CAST(max(active_users) FILTER (WHERE day_of_using = 19) AS BIGINT) AS d19,
       CAST(max(active_users) FILTER (WHERE day_of_using = 20) AS BIGINT) AS d20,
       CAST(max(active_users) FILTER (WHERE day_of_using = 21) AS BIGINT) AS d21
FROM rr GROUP BY source, start_date
