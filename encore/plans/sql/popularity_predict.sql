-- The 100 most-played track keys with their dense ids.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
dense AS (
    SELECT track_key, row_number() OVER (ORDER BY track_key) - 1 AS track_id
    FROM (SELECT DISTINCT track_key FROM keys)
),
counts AS (
    SELECT k.track_key, count(*) AS plays
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
    GROUP BY k.track_key
),
ranking AS (
    SELECT row_number() OVER (ORDER BY plays DESC, track_key) AS rank, track_key FROM counts
)
SELECT r.rank, r.track_key, d.track_id
FROM ranking r JOIN dense d ON d.track_key = r.track_key
WHERE r.rank <= 100
