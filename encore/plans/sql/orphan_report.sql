-- Msids named by plays but missing from the catalogue, per log.
SELECT 'interactions' AS table_name, recording_msid, count(*) AS plays, count(DISTINCT user_id) AS users
FROM interactions
WHERE recording_msid IS NOT NULL AND recording_msid NOT IN (SELECT recording_msid FROM tracks WHERE recording_msid IS NOT NULL)
GROUP BY recording_msid
UNION ALL
SELECT 'interactions_test' AS table_name, recording_msid, count(*) AS plays, count(DISTINCT user_id) AS users
FROM interactions_test
WHERE recording_msid IS NOT NULL AND recording_msid NOT IN (SELECT recording_msid FROM tracks WHERE recording_msid IS NOT NULL)
GROUP BY recording_msid
