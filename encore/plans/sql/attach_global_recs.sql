-- Every test user with the shared top-100 list and hit flags.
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
),
test_users AS (
    SELECT DISTINCT user_id FROM interactions_test WHERE user_id IS NOT NULL
),
truth AS (
    SELECT user_id, track_key, count(*) AS plays
    FROM test_res WHERE user_id IS NOT NULL GROUP BY user_id, track_key
),
counts AS (
    SELECT track_key, count(*) AS plays FROM train_res GROUP BY track_key
),
ranking AS (
    SELECT row_number() OVER (ORDER BY plays DESC, track_key) AS rank, track_key, plays
    FROM counts ORDER BY plays DESC, track_key LIMIT 100
)
SELECT u.user_id, r.rank, r.track_key,
       EXISTS (SELECT 1 FROM truth t WHERE t.user_id = u.user_id AND t.track_key = r.track_key) AS hit
FROM test_users u CROSS JOIN ranking r
