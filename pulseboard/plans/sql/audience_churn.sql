-- Weekly new, retained and gone users, from the first to the last observed week.
WITH p AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS period_start FROM feed_actions
            UNION SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) FROM message_actions),
     w AS (SELECT *, lag(period_start) OVER (PARTITION BY user_id ORDER BY period_start) AS prev_period,
                  lead(period_start) OVER (PARTITION BY user_id ORDER BY period_start) AS next_period FROM p),
     span AS (SELECT CAST(unnest(range(min(period_start), max(period_start) + 1, INTERVAL 7 DAY)) AS DATE) AS period_start FROM p),
     h AS (SELECT period_start, count_if(prev_period IS NULL) AS n, count_if(prev_period = period_start - 7) AS r FROM w GROUP BY 1),
     g AS (SELECT period_start + 7 AS period_start, count(*) AS gone FROM w
           WHERE next_period IS NULL OR next_period <> period_start + 7 GROUP BY 1)
SELECT span.period_start, CAST(coalesce(n, 0) AS BIGINT) AS new_users, CAST(coalesce(r, 0) AS BIGINT) AS retained_users,
       CAST(-coalesce(gone, 0) AS BIGINT) AS gone_users
FROM span LEFT JOIN h USING (period_start) LEFT JOIN g USING (period_start)
