-- Test users without any training row.
WITH test_users AS (
    SELECT DISTINCT user_id FROM interactions_test WHERE user_id IS NOT NULL
)
SELECT user_id FROM test_users
WHERE user_id NOT IN (SELECT user_id FROM interactions WHERE user_id IS NOT NULL)
