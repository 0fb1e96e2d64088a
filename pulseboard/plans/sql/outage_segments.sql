-- The broadest combinations of attributes that lost nearly all their users, from a full cube.
WITH f AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, coalesce(city, 'unknown') AS city, coalesce(os, 'unknown') AS os, coalesce(source, 'unknown') AS source,
                  coalesce(CAST(gender AS VARCHAR), 'unknown') AS gender, coalesce(CAST(age AS VARCHAR), 'unknown') AS age FROM feed_actions),
     c AS (SELECT day, city, os, source, gender, age, count(DISTINCT user_id) AS users FROM f GROUP BY day, CUBE (city, os, source, gender, age)),
     s AS (SELECT day + CAST(k AS INTEGER) AS day, city, os, source, gender, age, CAST(coalesce(sum(users) FILTER (WHERE k = 0), 0) AS BIGINT) AS users_day,
                  coalesce(sum(users) FILTER (WHERE k > 0), 0) AS usual FROM c, range(8) AS t(k) GROUP BY ALL),
     o AS (SELECT s.* FROM s JOIN (SELECT day, usual AS total FROM s WHERE coalesce(city, os, source, gender, age) IS NULL) USING (day)
           WHERE usual > 0 AND usual * 100 >= total AND users_day * 35 <= usual
                 AND day BETWEEN (SELECT min(day) + 7 FROM f) AND (SELECT max(day) FROM f))
SELECT day, city, os, source, gender, age, users_day, usual / 7 AS baseline_mean FROM o
WHERE NOT EXISTS (SELECT 1 FROM o AS b WHERE b.day = o.day AND coalesce(b.city = o.city, b.city IS NULL) AND coalesce(b.os = o.os, b.os IS NULL)
                  AND coalesce(b.source = o.source, b.source IS NULL) AND coalesce(b.gender = o.gender, b.gender IS NULL) AND coalesce(b.age = o.age, b.age IS NULL)
                  AND (b.city, b.os, b.source, b.gender, b.age) IS DISTINCT FROM (o.city, o.os, o.source, o.gender, o.age))
