-- Figures of each day as its 11:00 report on the next day saw them, and as they stand now.
WITH f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day,
                  timezone('UTC', received_at) < CAST(timezone('UTC', time) AS DATE) + INTERVAL 35 HOURS AS seen FROM feed_actions),
     r AS (SELECT day,
                  count(*) FILTER (WHERE action = 'view' AND seen) AS reported_views, count(*) FILTER (WHERE action = 'view') AS final_views,
                  count(*) FILTER (WHERE action = 'like' AND seen) AS reported_likes, count(*) FILTER (WHERE action = 'like') AS final_likes,
                  count(DISTINCT user_id) FILTER (WHERE seen) AS reported_dau, count(DISTINCT user_id) AS final_dau,
                  count(DISTINCT post_id) FILTER (WHERE seen) AS reported_posts, count(DISTINCT post_id) AS final_posts,
                  count(*) FILTER (WHERE NOT seen) AS late_rows
           FROM f GROUP BY day)
SELECT *, reported_views <> final_views OR reported_likes <> final_likes OR reported_dau <> final_dau OR reported_posts <> final_posts AS changed FROM r
