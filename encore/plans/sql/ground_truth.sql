-- Per test user, the sorted set of resolved held-out keys and the resolved play count.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
test_res AS (
    SELECT t.*, k.track_key
    FROM interactions_test t JOIN keys k ON t.recording_msid = k.recording_msid
),
test_users AS (
    SELECT DISTINCT user_id FROM interactions_test WHERE user_id IS NOT NULL
),
truth AS (
    SELECT user_id, track_key, count(*) AS plays
    FROM test_res WHERE user_id IS NOT NULL GROUP BY user_id, track_key
)
SELECT u.user_id,
       coalesce(list_sort(g.keys), CAST([] AS VARCHAR[])) AS truth,
       coalesce(g.n_plays, 0) AS n_plays
FROM test_users u
LEFT JOIN (SELECT user_id, list(track_key) AS keys, sum(plays) AS n_plays
           FROM truth GROUP BY user_id) g ON g.user_id = u.user_id
