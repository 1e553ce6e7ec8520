-- Per training user: resolved plays, distinct tracks, first and last play (final state of the stream).
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
)
SELECT user_id, count(*) AS plays, count(DISTINCT track_key) AS distinct_tracks,
       min(listened_at) AS first_play, max(listened_at) AS last_play
FROM train_res WHERE user_id IS NOT NULL GROUP BY user_id
