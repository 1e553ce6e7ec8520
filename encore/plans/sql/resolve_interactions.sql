-- Every training play with its track key, NULL for orphans.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
)
SELECT i.user_id, i.recording_msid, i.listened_at, i.inserted_at, k.track_key
FROM interactions i LEFT JOIN keys k ON i.recording_msid = k.recording_msid
