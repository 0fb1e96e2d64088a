WITH likes AS (
    SELECT DISTINCT user_id, post_id
    FROM feed_actions
    WHERE action = 'like' AND user_id IS NOT NULL AND post_id IS NOT NULL
),
sizes AS (
    SELECT post_id, count(*) AS likers FROM likes GROUP BY post_id
),
pairs AS (
    SELECT a.post_id, b.post_id AS related_post_id, count(*) AS shared_likers
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.post_id <> b.post_id
    GROUP BY ALL
    HAVING count(*) >= 3
),
scored AS (
    SELECT p.*, p.shared_likers::DOUBLE / (s.likers + r.likers - p.shared_likers) AS similarity
    FROM pairs p
    JOIN sizes s ON s.post_id = p.post_id
    JOIN sizes r ON r.post_id = p.related_post_id
)
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, shared_likers DESC, related_post_id)::INT AS rank,
       related_post_id, shared_likers, similarity
FROM scored
QUALIFY rank <= 10
