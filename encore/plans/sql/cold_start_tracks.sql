-- Keys played in the held-out log and never in training.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
),
test_res AS (
    SELECT t.*, k.track_key
    FROM interactions_test t JOIN keys k ON t.recording_msid = k.recording_msid
)
SELECT track_key, count(*) AS test_plays, count(DISTINCT user_id) AS test_users
FROM test_res
WHERE track_key NOT IN (SELECT track_key FROM train_res)
GROUP BY track_key
