-- Names of each key's most played msid, both from one catalogue row.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
counts AS (SELECT recording_msid, count(*) AS plays FROM interactions GROUP BY recording_msid),
ranked AS (
    SELECT k.track_key, t.artist_name, t.track_name, row_number() OVER (
        PARTITION BY k.track_key
        ORDER BY coalesce(c.plays, 0) DESC, k.recording_msid, t.artist_name NULLS LAST, t.track_name NULLS LAST
    ) AS place
    FROM keys k JOIN tracks t ON k.recording_msid = t.recording_msid
    LEFT JOIN counts c ON k.recording_msid = c.recording_msid
)
SELECT track_key, artist_name, track_name FROM ranked WHERE place = 1
