-- MAP@k and NDCG@k of the damped (square root) popularity list.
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
matrix AS (
    SELECT user_id, track_key, count(*) AS plays
    FROM train_res WHERE user_id IS NOT NULL GROUP BY user_id, track_key
),
ranking AS (
    SELECT row_number() OVER (ORDER BY tie DESC, track_key) AS rank, track_key, score
    FROM (SELECT track_key, score,
                 CASE WHEN score = 0 THEN 0.0
                      ELSE round(score / pow(10.0, floor(log10(abs(score)))), 9) * pow(10.0, floor(log10(abs(score)))) END AS tie
          FROM (SELECT track_key, sum(sqrt(plays)) AS score FROM matrix GROUP BY track_key))
    ORDER BY tie DESC, track_key LIMIT 100
),
hits AS (
    SELECT t.user_id, r.rank,
           row_number() OVER (PARTITION BY t.user_id ORDER BY r.rank) AS j
    FROM truth t JOIN ranking r ON t.track_key = r.track_key
),
per_user AS (
    SELECT h.user_id, ks.k,
           sum(CAST(h.j AS DOUBLE) / h.rank) / least(s.n_keys, ks.k) AS ap,
           sum(1.0 / log2(h.rank + 1)) / max(d.v) AS ndcg
    FROM hits h
    JOIN ks ON h.rank <= ks.k
    JOIN sizes s ON s.user_id = h.user_id
    JOIN idcg d ON d.m = least(s.n_keys, ks.k)
    GROUP BY h.user_id, ks.k, s.n_keys, s.n_plays
),
cohort AS (
    SELECT user_id FROM test_users
)
SELECT ks.k,
       n.n_users,
       coalesce(sum(p.ap), 0) / n.n_users AS map,
       coalesce(sum(p.ndcg), 0) / n.n_users AS ndcg
FROM ks
CROSS JOIN (SELECT count(*) AS n_users FROM cohort) n
LEFT JOIN (SELECT * FROM per_user WHERE user_id IN (SELECT user_id FROM cohort)) p ON p.k = ks.k
GROUP BY ks.k, n.n_users
ORDER BY ks.k
