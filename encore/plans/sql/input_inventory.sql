-- Rows and columns of each input.
SELECT 'tracks' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (DESCRIBE tracks)) AS n_columns FROM tracks
UNION ALL
SELECT 'interactions', count(*), (SELECT count(*) FROM (DESCRIBE interactions)) FROM interactions
UNION ALL
SELECT 'interactions_test', count(*), (SELECT count(*) FROM (DESCRIBE interactions_test)) FROM interactions_test
