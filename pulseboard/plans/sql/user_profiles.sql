-- Distinct (user, gender, age, os) combinations over all feed rows.
SELECT DISTINCT user_id, gender, age, os FROM feed_actions
