-- The 100 most-played track keys.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
),
counts AS (
    SELECT track_key, count(*) AS plays FROM train_res GROUP BY track_key
),
ranking AS (
    SELECT row_number() OVER (ORDER BY plays DESC, track_key) AS rank, track_key, plays
    FROM counts ORDER BY plays DESC, track_key LIMIT 100
)
SELECT rank, track_key, plays FROM ranking
