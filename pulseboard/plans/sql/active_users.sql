-- Daily users with the distinct users of the day's Monday-start week and calendar month.
WITH p AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
     d AS (SELECT day, count(*) AS dau FROM p GROUP BY day),
     w AS (SELECT date_trunc('week', day) AS wk, count(DISTINCT user_id) AS wau FROM p GROUP BY 1),
     m AS (SELECT date_trunc('month', day) AS mo, count(DISTINCT user_id) AS mau FROM p GROUP BY 1)
SELECT d.day, CAST(dau AS BIGINT) AS dau, CAST(wau AS BIGINT) AS wau, CAST(mau AS BIGINT) AS mau
FROM d JOIN w ON date_trunc('week', d.day) = w.wk JOIN m ON date_trunc('month', d.day) = m.mo
