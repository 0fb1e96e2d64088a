-- Each dimension value's part of the jump that made a series alert under live scoring.
WITH fb AS (SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', time)) AS t15, count(DISTINCT user_id) AS users,
                   count_if(action IS NOT DISTINCT FROM 'view') AS views, count_if(action IS NOT DISTINCT FROM 'like') AS likes FROM feed_actions GROUP BY 1),
     mb AS (SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', time)) AS t15, count(DISTINCT user_id) AS users,
                   count(reciever_id) AS messages_sent FROM message_actions GROUP BY 1),
     s0 AS (SELECT 'feed' AS service, 'users' AS metric, t15, CAST(users AS BIGINT) AS value FROM fb
            UNION ALL SELECT 'feed', 'views', t15, CAST(views AS BIGINT) FROM fb
            UNION ALL SELECT 'feed', 'likes', t15, CAST(likes AS BIGINT) FROM fb
            UNION ALL SELECT 'messenger', 'users', t15, CAST(users AS BIGINT) FROM mb
            UNION ALL SELECT 'messenger', 'messages_sent', t15, CAST(messages_sent AS BIGINT) FROM mb),
     q AS (SELECT *,
                  CASE WHEN count(*) OVER w7 = 7 THEN quantile_cont(CAST(value AS DOUBLE), 0.25) OVER w7 END AS q25,
                  CASE WHEN count(*) OVER w7 = 7 THEN quantile_cont(CAST(value AS DOUBLE), 0.75) OVER w7 END AS q75,
                  lag(value) OVER w AS prev
           FROM s0
           WINDOW w AS (PARTITION BY service, metric ORDER BY t15),
                  w7 AS (PARTITION BY service, metric ORDER BY t15 ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
     b AS (SELECT *, avg(q25 - 2.5 * (q75 - q25)) OVER wb AS low, avg(q75 + 2.5 * (q75 - q25)) OVER wb AS up
           FROM q WINDOW wb AS (PARTITION BY service, metric ORDER BY t15 ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)),
     d AS (SELECT *, coalesce(value < low OR value > up, false) AS is_out,
                  CASE WHEN prev IS NULL THEN NULL
                       WHEN prev = 0 THEN CASE WHEN value = 0 THEN NULL ELSE CAST('inf' AS DOUBLE) END
                       ELSE abs(value - prev) * 100.0 / prev END AS diff
           FROM b),
     al AS (SELECT service, metric, t15, prev_t15, value > prev AS rose
            FROM (SELECT *, lag(t15) OVER (PARTITION BY service, metric ORDER BY t15) AS prev_t15 FROM d) WHERE is_out AND coalesce(diff > 25, false)),
     ev AS (SELECT 'feed' AS service, time_bucket(INTERVAL '15 minutes', timezone('UTC', time)) AS t15, user_id, action, NULL AS reciever_id,
                   country, city, os, source, gender, age FROM feed_actions
            UNION ALL SELECT 'messenger', time_bucket(INTERVAL '15 minutes', timezone('UTC', time)), user_id, NULL, reciever_id,
                   country, city, os, source, gender, age FROM message_actions),
     st AS (SELECT service, t15, user_id, action, reciever_id,
                   unnest(['country', 'city', 'os', 'source', 'gender', 'age']) AS dimension,
                   unnest([coalesce(country, 'unknown'), coalesce(city, 'unknown'), coalesce(os, 'unknown'), coalesce(source, 'unknown'),
                           coalesce(CAST(gender AS VARCHAR), 'unknown'), coalesce(CAST(age AS VARCHAR), 'unknown')]) AS dimension_value FROM ev),
     c AS (SELECT service, t15, dimension, dimension_value, count(DISTINCT user_id) AS users, count_if(action IS NOT DISTINCT FROM 'view') AS views,
                  count_if(action IS NOT DISTINCT FROM 'like') AS likes, count(reciever_id) AS messages_sent FROM st GROUP BY ALL),
     j AS (SELECT al.service, metric, al.t15, rose, dimension, dimension_value, c.t15 = al.t15 AS now,
                  CASE metric WHEN 'users' THEN users WHEN 'views' THEN views WHEN 'likes' THEN likes ELSE messages_sent END AS n
           FROM al JOIN c ON c.service = al.service AND c.t15 IN (al.t15, al.prev_t15)),
     g AS (SELECT service, metric, t15, rose, dimension, dimension_value, CAST(coalesce(sum(n) FILTER (WHERE now), 0) AS BIGINT) AS value,
                  CAST(coalesce(sum(n) FILTER (WHERE NOT now), 0) AS BIGINT) AS previous FROM j GROUP BY ALL)
SELECT service, metric, t15, dimension, dimension_value, value, previous, value - previous AS change,
       CAST(dense_rank() OVER (PARTITION BY service, metric, t15, dimension ORDER BY CASE WHEN rose THEN previous - value ELSE value - previous END) AS INTEGER) AS rank
FROM g
