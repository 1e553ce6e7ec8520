-- For each test user, the 100 most popular keys they did not play in training.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
),
test_users AS (
    SELECT DISTINCT user_id FROM interactions_test WHERE user_id IS NOT NULL
),
matrix AS (
    SELECT user_id, track_key, count(*) AS plays
    FROM train_res WHERE user_id IS NOT NULL GROUP BY user_id, track_key
),
counts AS (
    SELECT track_key, count(*) AS plays FROM train_res GROUP BY track_key
),
full_ranking AS (
    SELECT track_key, row_number() OVER (ORDER BY plays DESC, track_key) AS grank FROM counts
),
recs AS (
    SELECT user_id, rank, track_key FROM (
        SELECT u.user_id, f.track_key,
               row_number() OVER (PARTITION BY u.user_id ORDER BY f.grank) AS rank
        FROM test_users u CROSS JOIN full_ranking f
        WHERE NOT EXISTS (SELECT 1 FROM matrix m
                          WHERE m.user_id = u.user_id AND m.track_key = f.track_key))
    WHERE rank <= 100
)
SELECT user_id, rank, track_key FROM recs
