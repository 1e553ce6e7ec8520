-- Catalogue msids whose rows disagree on the mbid.
SELECT recording_msid, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT recording_mbid) FILTER (WHERE recording_mbid IS NOT NULL)), CAST([] AS VARCHAR[])) AS mbids,
       bool_or(recording_mbid IS NULL) AS has_null,
       coalesce(min(recording_mbid), recording_msid) AS track_key
FROM tracks WHERE recording_msid IS NOT NULL
GROUP BY recording_msid
HAVING count(DISTINCT recording_mbid) + max(CASE WHEN recording_mbid IS NULL THEN 1 ELSE 0 END) >= 2
