-- Five-fold cross-validation of the popularity list: mean and sample deviation per k.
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
),
idcg AS (
    SELECT i AS m, sum(1.0 / log2(i + 1)) OVER (ORDER BY i ROWS UNBOUNDED PRECEDING) AS v
    FROM range(1, 101) t(i)
),
ks AS (
    SELECT unnest([5, 10, 20, 50, 100]) AS k
),
folded AS (
    SELECT user_id, track_key, plays,
           CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR) || '|' || track_key || '|42'), 1, 8))::UBIGINT % 5 AS INTEGER) AS fold
    FROM matrix
), folds AS (
    SELECT unnest([0, 1, 2, 3, 4]) AS fold
), outside AS (
    SELECT f.fold, m.track_key, sum(m.plays) AS plays
    FROM folds f JOIN folded m ON m.fold <> f.fold
    GROUP BY f.fold, m.track_key
), lists AS (
    SELECT fold, track_key, rank FROM (
        SELECT fold, track_key,
               row_number() OVER (PARTITION BY fold ORDER BY plays DESC, track_key) AS rank
        FROM outside)
    WHERE rank <= 100
), sizes AS (
    SELECT user_id, fold, count(*) AS n_keys FROM folded GROUP BY user_id, fold
), hits AS (
    SELECT m.user_id, m.fold, l.rank,
           row_number() OVER (PARTITION BY m.user_id, m.fold ORDER BY l.rank) AS j
    FROM folded m JOIN lists l ON l.fold = m.fold AND l.track_key = m.track_key
), per_user AS (
    SELECT h.user_id, h.fold, ks.k,
           sum(CAST(h.j AS DOUBLE) / h.rank) / least(s.n_keys, ks.k) AS ap,
           sum(1.0 / log2(h.rank + 1)) / max(d.v) AS ndcg
    FROM hits h
    JOIN ks ON h.rank <= ks.k
    JOIN sizes s ON s.user_id = h.user_id AND s.fold = h.fold
    JOIN idcg d ON d.m = least(s.n_keys, ks.k)
    GROUP BY h.user_id, h.fold, ks.k, s.n_keys
), per_fold AS (
    SELECT f.fold, ks.k,
           coalesce(sum(p.ap), 0) / max(u.n) AS map,
           coalesce(sum(p.ndcg), 0) / max(u.n) AS ndcg
    FROM folds f CROSS JOIN ks
    JOIN (SELECT fold, count(*) AS n FROM sizes GROUP BY fold) u ON u.fold = f.fold
    LEFT JOIN per_user p ON p.fold = f.fold AND p.k = ks.k
    GROUP BY f.fold, ks.k
)
SELECT k, avg(map) AS map_mean, stddev_samp(map) AS map_stddev,
       avg(ndcg) AS ndcg_mean, stddev_samp(ndcg) AS ndcg_stddev
FROM per_fold GROUP BY k ORDER BY k
