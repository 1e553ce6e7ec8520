-- Each test user's own most-played list with hit flags; one NULL row without a list.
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
matrix AS (
    SELECT user_id, track_key, count(*) AS plays
    FROM train_res WHERE user_id IS NOT NULL GROUP BY user_id, track_key
),
recs AS (
    SELECT user_id, rank, track_key, plays FROM (
        SELECT user_id, track_key, plays,
               row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, track_key) AS rank
        FROM matrix)
    WHERE rank <= 100
)
SELECT r.user_id, r.rank, r.track_key,
       EXISTS (SELECT 1 FROM truth t WHERE t.user_id = r.user_id AND t.track_key = r.track_key) AS hit
FROM recs r WHERE r.user_id IN (SELECT user_id FROM test_users)
UNION ALL
SELECT u.user_id, NULL, NULL, NULL
FROM test_users u WHERE u.user_id NOT IN (SELECT user_id FROM recs)
