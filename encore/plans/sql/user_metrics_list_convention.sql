-- AP@k and NDCG@k per test user when repeated test plays count.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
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
),
sizes AS (
    SELECT user_id, count(*) AS n_keys, sum(plays) AS n_plays FROM truth GROUP BY user_id
),
idcg AS (
    SELECT i AS m, sum(1.0 / log2(i + 1)) OVER (ORDER BY i ROWS UNBOUNDED PRECEDING) AS v
    FROM range(1, 101) t(i)
),
ks AS (
    SELECT unnest([5, 10, 20, 50, 100]) AS k
),
counts AS (
    SELECT track_key, count(*) AS plays FROM train_res GROUP BY track_key
),
ranking AS (
    SELECT row_number() OVER (ORDER BY plays DESC, track_key) AS rank, track_key, plays
    FROM counts ORDER BY plays DESC, track_key LIMIT 100
),
hits AS (
    SELECT t.user_id, r.rank,
           row_number() OVER (PARTITION BY t.user_id ORDER BY r.rank) AS j
    FROM truth t JOIN ranking r ON t.track_key = r.track_key
),
per_user AS (
    SELECT h.user_id, ks.k,
           sum(CAST(h.j AS DOUBLE) / h.rank) / s.n_plays AS ap,
           sum(1.0 / log2(h.rank + 1)) / max(d.v) AS ndcg
    FROM hits h
    JOIN ks ON h.rank <= ks.k
    JOIN sizes s ON s.user_id = h.user_id
    JOIN idcg d ON d.m = least(s.n_plays, ks.k)
    GROUP BY h.user_id, ks.k, s.n_keys, s.n_plays
)
SELECT u.user_id, ks.k, coalesce(p.ap, 0.0) AS ap, coalesce(p.ndcg, 0.0) AS ndcg
FROM test_users u CROSS JOIN ks
LEFT JOIN per_user p ON p.user_id = u.user_id AND p.k = ks.k
