-- Msids whose key or dense id differs between the previous and the current catalogue.
WITH old_keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks_previous WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
old_mapping AS (
    SELECT recording_msid, track_key, dense_rank() OVER (ORDER BY track_key) - 1 AS track_id
    FROM old_keys
),
new_keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
new_mapping AS (
    SELECT recording_msid, track_key, dense_rank() OVER (ORDER BY track_key) - 1 AS track_id
    FROM new_keys
)
SELECT coalesce(o.recording_msid, n.recording_msid) AS recording_msid,
       o.track_key AS previous_key, o.track_id AS previous_id, n.track_key, n.track_id
FROM old_mapping o FULL JOIN new_mapping n ON o.recording_msid = n.recording_msid
WHERE o.track_key IS DISTINCT FROM n.track_key OR o.track_id IS DISTINCT FROM n.track_id
