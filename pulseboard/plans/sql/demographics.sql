-- Users by gender, age, country and OS from each user's latest profile, and an 'all' row with mean age.
WITH l AS (SELECT user_id, gender, age, os, country FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, received_at DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, source DESC NULLS LAST) AS rn FROM feed_actions) WHERE rn = 1)
SELECT 'gender' AS dimension, coalesce(CAST(gender AS VARCHAR), 'unknown') AS dimension_value, CAST(count(*) AS BIGINT) AS users,
       CAST(NULL AS DOUBLE) AS mean_age FROM l GROUP BY 2
UNION ALL SELECT 'age', coalesce(CAST(age AS VARCHAR), 'unknown'), CAST(count(*) AS BIGINT), NULL FROM l GROUP BY 2
UNION ALL SELECT 'country', coalesce(country, 'unknown'), CAST(count(*) AS BIGINT), NULL FROM l GROUP BY 2
UNION ALL SELECT 'os', coalesce(os, 'unknown'), CAST(count(*) AS BIGINT), NULL FROM l GROUP BY 2
UNION ALL SELECT 'all', 'all', CAST(count(*) AS BIGINT), avg(age) FROM l
