-- Per track key: resolved plays, distinct listeners, first and last play.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
)
SELECT track_key, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       min(listened_at) AS first_play, max(listened_at) AS last_play
FROM train_res GROUP BY track_key
