-- Rows of both logs with a user and a catalogue msid, repeats kept.
SELECT 'interactions' AS table_name, user_id, recording_msid, listened_at, inserted_at
FROM interactions WHERE user_id IS NOT NULL
  AND recording_msid IN (SELECT recording_msid FROM tracks WHERE recording_msid IS NOT NULL)
UNION ALL
SELECT 'interactions_test' AS table_name, user_id, recording_msid, listened_at, inserted_at
FROM interactions_test WHERE user_id IS NOT NULL
  AND recording_msid IN (SELECT recording_msid FROM tracks WHERE recording_msid IS NOT NULL)
