-- Daily users of the feed only, the messenger only (senders), both and either.
WITH u AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS period_start, user_id, 1 AS f, 0 AS m FROM feed_actions
  UNION ALL
  SELECT CAST(timezone('UTC', time) AS DATE), user_id, 0, 1 FROM message_actions),
p AS (SELECT period_start, user_id, max(f) AS f, max(m) AS m FROM u GROUP BY 1, 2)
SELECT period_start, CAST(count_if(f = 1 AND m = 0) AS BIGINT) AS feed_only,
       CAST(count_if(m = 1 AND f = 0) AS BIGINT) AS messenger_only,
       CAST(count_if(f = 1 AND m = 1) AS BIGINT) AS both,
       CAST(count(*) AS BIGINT) AS either
FROM p GROUP BY 1
