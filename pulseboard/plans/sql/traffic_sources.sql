-- Weekly users, events, views, likes, CTR and user share per traffic source (null is a source).
WITH g AS (
  SELECT CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS period_start, source,
         count(DISTINCT user_id) AS users, count(*) AS events,
         count_if(action IS NOT DISTINCT FROM 'view') AS views, count_if(action IS NOT DISTINCT FROM 'like') AS likes
  FROM feed_actions GROUP BY 1, 2)
SELECT period_start, source, CAST(users AS BIGINT) AS users, CAST(events AS BIGINT) AS events,
       CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr,
       CAST(users AS DOUBLE) / sum(users) OVER (PARTITION BY period_start) AS user_share
FROM g
