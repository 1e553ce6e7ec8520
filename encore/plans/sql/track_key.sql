-- Every catalogue row with its canonical key.
SELECT recording_msid, recording_mbid, artist_name, track_name,
       coalesce(recording_mbid, recording_msid) AS track_key
FROM tracks
