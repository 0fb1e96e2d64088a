-- The five 15-minute series scored with the band smoothed over rows t-3..t+3.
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
           FROM q WINDOW wb AS (PARTITION BY service, metric ORDER BY t15 ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
     d AS (SELECT *, coalesce(value < low OR value > up, false) AS is_out,
                  CASE WHEN prev IS NULL THEN NULL
                       WHEN prev = 0 THEN CASE WHEN value = 0 THEN NULL ELSE CAST('inf' AS DOUBLE) END
                       ELSE abs(value - prev) * 100.0 / prev END AS diff
           FROM b)
SELECT service, metric, t15, value, q25, q75, low, up, is_out, diff, is_out AND coalesce(diff > 25, false) AS is_alert FROM d
