-- Test users with fewer than five raw training rows.
WITH test_users AS (
    SELECT DISTINCT user_id FROM interactions_test WHERE user_id IS NOT NULL
)
SELECT u.user_id, coalesce(c.n, 0) AS train_rows
FROM test_users u
LEFT JOIN (SELECT user_id, count(*) AS n FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id) c
  ON c.user_id = u.user_id
WHERE coalesce(c.n, 0) < 5
