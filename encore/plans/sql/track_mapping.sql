-- Each catalogue msid with its key and the key's dense id.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
dense AS (
    SELECT track_key, row_number() OVER (ORDER BY track_key) - 1 AS track_id
    FROM (SELECT DISTINCT track_key FROM keys)
)
SELECT k.recording_msid, k.track_key, d.track_id
FROM keys k JOIN dense d ON d.track_key = k.track_key
