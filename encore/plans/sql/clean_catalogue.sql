-- One catalogue row per msid with the smallest non-NULL value of each column.
SELECT recording_msid, min(recording_mbid) AS recording_mbid, min(artist_name) AS artist_name,
       min(track_name) AS track_name
FROM tracks WHERE recording_msid IS NOT NULL GROUP BY recording_msid
