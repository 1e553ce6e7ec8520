-- Resolved plays per UTC play date and key.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
)
SELECT CAST(listened_at AT TIME ZONE 'UTC' AS DATE) AS play_date, track_key, count(*) AS plays
FROM train_res GROUP BY 1, 2
