-- Attributes of each user's latest feed row (by time, then arrival).
SELECT user_id, gender, age, os, country, city, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, received_at DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, source DESC NULLS LAST) AS rn FROM feed_actions)
WHERE rn = 1
