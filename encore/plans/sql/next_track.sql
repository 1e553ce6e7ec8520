-- The 100 tracks that follow each track most often in a user's resolved plays.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
followed AS (
    SELECT k.track_key, lead(k.track_key) OVER (PARTITION BY i.user_id ORDER BY i.listened_at, k.track_key) AS next_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
    WHERE i.user_id IS NOT NULL AND i.listened_at IS NOT NULL
),
counts AS (
    SELECT track_key, next_key, count(*) AS transitions FROM followed WHERE track_key <> next_key GROUP BY ALL
),
ranked AS (
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY track_key) AS share,
        row_number() OVER (PARTITION BY track_key ORDER BY transitions DESC, next_key) AS rank
    FROM counts
)
SELECT track_key, rank, next_key, transitions, share FROM ranked WHERE rank <= 100
