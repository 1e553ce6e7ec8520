-- Keys merging several catalogue msids, with the training plays they gather.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
),
counts AS (
    SELECT track_key, count(*) AS plays FROM train_res GROUP BY track_key
)
SELECT k.track_key, count(*) AS n_msids, list_sort(list(k.recording_msid)) AS msids,
       coalesce(max(c.plays), 0) AS plays
FROM keys k LEFT JOIN counts c ON c.track_key = k.track_key
GROUP BY k.track_key HAVING count(*) >= 2
