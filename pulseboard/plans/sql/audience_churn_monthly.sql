-- Monthly new, retained and gone users, from the first to the last observed month.
WITH p AS (SELECT user_id, CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS m FROM feed_actions
           UNION SELECT user_id, CAST(date_trunc('month', timezone('UTC', time)) AS DATE) FROM message_actions),
     months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS period_start FROM p)
SELECT period_start,
       (SELECT count(*) FROM p WHERE m = period_start AND user_id NOT IN (SELECT user_id FROM p AS q WHERE q.m < period_start)) AS new_users,
       (SELECT count(*) FROM p WHERE m = period_start AND user_id IN (SELECT user_id FROM p AS q WHERE q.m = period_start - INTERVAL 1 MONTH)) AS retained_users,
       -(SELECT count(*) FROM p WHERE m = period_start - INTERVAL 1 MONTH AND user_id NOT IN (SELECT user_id FROM p AS q WHERE q.m = period_start)) AS gone_users
FROM months
