-- Dense indices of users and tracks of the matrix, most connected first.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
),
matrix AS (
    SELECT user_id, track_key, count(*) AS plays
    FROM train_res WHERE user_id IS NOT NULL GROUP BY user_id, track_key
)
SELECT 'user' AS kind, label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS idx,
       n AS n_partners
FROM (SELECT CAST(user_id AS VARCHAR) AS label, count(*) AS n FROM matrix GROUP BY user_id)
UNION ALL
SELECT 'track', label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER), n
FROM (SELECT track_key AS label, count(*) AS n FROM matrix GROUP BY track_key)
