-- Users active in the seven days before the worst day but absent on it, with their latest baseline attributes.
-- The worst day is the one on which a city lost most against its seven days before.
WITH f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
     cd AS (SELECT trim(city) AS city, day, count(DISTINCT user_id) AS users FROM f WHERE city IS NOT NULL GROUP BY 1, 2),
     lo AS (SELECT min(day) AS low, max(day) AS high FROM cd),
     grid AS (SELECT city, low, CAST(unnest(range(low, high + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT DISTINCT city FROM cd), lo),
     sc AS (SELECT city, day, low, coalesce(users, 0) AS users, avg(coalesce(users, 0)) OVER (PARTITION BY city ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual
            FROM grid LEFT JOIN cd USING (city, day)),
     bad AS (SELECT day AS d FROM sc WHERE usual > 0 AND day >= low + 7 ORDER BY (usual - users) / sqrt(usual) DESC, day LIMIT 1),
     b AS (SELECT f.* FROM f, bad WHERE f.day BETWEEN bad.d - 7 AND bad.d - 1),
     t AS (SELECT DISTINCT user_id FROM f, bad WHERE f.day = bad.d),
     l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, received_at DESC, country DESC NULLS LAST, city DESC NULLS LAST, os DESC NULLS LAST, source DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST) AS rn,
                  count(DISTINCT day) OVER (PARTITION BY user_id) AS baseline_days_active FROM b)
SELECT user_id, CAST(baseline_days_active AS BIGINT) AS baseline_days_active, country, city, os, source, gender, age
FROM l WHERE rn = 1 AND user_id NOT IN (SELECT user_id FROM t)
