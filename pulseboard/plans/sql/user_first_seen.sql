-- Each user's first UTC day and the source of the earliest row.
SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS start_date, source AS first_source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time, received_at, source IS NULL, source) AS rn FROM feed_actions)
WHERE rn = 1
