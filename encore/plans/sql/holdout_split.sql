-- Each user's last fifth of training rows by time is 'test', the rest 'train'.
WITH ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY listened_at, recording_msid NULLS FIRST, inserted_at) AS pos,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM interactions WHERE user_id IS NOT NULL
), split AS (
    SELECT user_id, recording_msid, listened_at, inserted_at,
           CASE WHEN pos > n - floor(0.2 * n) THEN 'test' ELSE 'train' END AS split
    FROM ordered
)
SELECT user_id, recording_msid, listened_at, inserted_at, split FROM split
