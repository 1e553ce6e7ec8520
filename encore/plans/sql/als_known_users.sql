-- Users with a resolved training play: exactly those the implicit model holds factors for.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
)
SELECT DISTINCT user_id FROM train_res WHERE user_id IS NOT NULL
