-- Weekly active users split into new, retained and returned.
WITH p AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS period_start FROM feed_actions
            UNION SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) FROM message_actions),
     w AS (SELECT *, lag(period_start) OVER (PARTITION BY user_id ORDER BY period_start) AS prev_period,
                  lead(period_start) OVER (PARTITION BY user_id ORDER BY period_start) AS next_period FROM p)
SELECT period_start, CAST(count(*) AS BIGINT) AS active_users,
       CAST(count_if(prev_period IS NULL) AS BIGINT) AS new_users,
       CAST(count_if(coalesce(prev_period = period_start - 7, false)) AS BIGINT) AS retained_users,
       CAST(count_if(coalesce(prev_period IS NOT NULL AND prev_period <> period_start - 7, false)) AS BIGINT) AS returned_users
FROM w GROUP BY 1
