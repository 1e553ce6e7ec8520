-- Held-out rows of cold users.
WITH test_users AS (
    SELECT DISTINCT user_id FROM interactions_test WHERE user_id IS NOT NULL
)
SELECT t.user_id, t.recording_msid, t.listened_at, t.inserted_at
FROM interactions_test t
WHERE t.user_id IN (SELECT user_id FROM test_users
                    WHERE user_id NOT IN (SELECT user_id FROM interactions WHERE user_id IS NOT NULL))
