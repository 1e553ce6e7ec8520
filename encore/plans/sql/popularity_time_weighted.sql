-- The 100 keys with the highest time-decayed play count.
WITH keys AS (
    SELECT recording_msid, coalesce(min(recording_mbid), recording_msid) AS track_key
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
),
train_res AS (
    SELECT i.*, k.track_key
    FROM interactions i JOIN keys k ON i.recording_msid = k.recording_msid
),
days AS (
    SELECT track_key, CAST(listened_at AT TIME ZONE 'UTC' AS DATE) AS day FROM train_res
), ranking AS (
    SELECT row_number() OVER (ORDER BY tie DESC, track_key) AS rank, track_key, score
    FROM (SELECT track_key, score,
                 CASE WHEN score = 0 THEN 0.0
                      ELSE round(score / pow(10.0, floor(log10(abs(score)))), 9) * pow(10.0, floor(log10(abs(score)))) END AS tie
          FROM (SELECT track_key,
                       sum(exp(-0.3 * date_diff('day', day, (SELECT max(day) FROM days)) / 30.0)) AS score
                FROM days GROUP BY track_key))
    ORDER BY tie DESC, track_key LIMIT 100
)
SELECT rank, track_key, score FROM ranking
