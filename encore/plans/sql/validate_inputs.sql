-- Defect counts of the catalogue and both play logs.
SELECT 'tracks' AS table_name, 'null_recording_msid' AS check_name,
       count(*) FILTER (WHERE recording_msid IS NULL) AS n_bad FROM tracks
UNION ALL
SELECT 'tracks', 'repeated_rows', (SELECT count(*) FROM tracks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tracks))
UNION ALL
SELECT 'tracks', 'conflicting_msids', count(*) FROM (
    SELECT recording_msid FROM tracks WHERE recording_msid IS NOT NULL
    GROUP BY recording_msid
    HAVING count(DISTINCT recording_mbid) + max(CASE WHEN recording_mbid IS NULL THEN 1 ELSE 0 END) >= 2)
UNION ALL
SELECT 'interactions', 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM interactions
UNION ALL
SELECT 'interactions', 'null_recording_msid', count(*) FILTER (WHERE recording_msid IS NULL) FROM interactions
UNION ALL
SELECT 'interactions', 'orphan_rows', count(*) FROM interactions
WHERE recording_msid IS NOT NULL AND recording_msid NOT IN (SELECT recording_msid FROM tracks WHERE recording_msid IS NOT NULL)
UNION ALL
SELECT 'interactions', 'repeated_rows', (SELECT count(*) FROM interactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions))
UNION ALL
SELECT 'interactions_test', 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM interactions_test
UNION ALL
SELECT 'interactions_test', 'null_recording_msid', count(*) FILTER (WHERE recording_msid IS NULL) FROM interactions_test
UNION ALL
SELECT 'interactions_test', 'orphan_rows', count(*) FROM interactions_test
WHERE recording_msid IS NOT NULL AND recording_msid NOT IN (SELECT recording_msid FROM tracks WHERE recording_msid IS NOT NULL)
UNION ALL
SELECT 'interactions_test', 'repeated_rows', (SELECT count(*) FROM interactions_test) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions_test))
