-- Dense ids of the distinct track keys in binary order.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
dense AS (
    SELECT track_key, row_number() OVER (ORDER BY track_key) - 1 AS track_id
    FROM (SELECT DISTINCT track_key FROM keys)
)
SELECT track_key, track_id FROM dense
