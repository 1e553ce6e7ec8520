-- Each user's plays in sittings: a pause of over 30 minutes starts a new one.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
plays AS (
    SELECT i.user_id, i.listened_at, k.track_key,
        lag(i.listened_at) OVER (PARTITION BY i.user_id ORDER BY i.listened_at) AS previous
    FROM interactions i LEFT JOIN keys k ON i.recording_msid = k.recording_msid
    WHERE i.user_id IS NOT NULL AND i.listened_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE previous IS NULL OR listened_at > previous + INTERVAL 30 MINUTE) OVER (
        PARTITION BY user_id ORDER BY listened_at
    ) AS session
    FROM plays
)
SELECT user_id, min(listened_at) AS session_start, max(listened_at) AS session_end,
    count(*) AS plays, count(DISTINCT track_key) AS distinct_tracks
FROM numbered GROUP BY user_id, session
