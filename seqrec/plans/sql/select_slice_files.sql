-- select_slice_files: reference result in DuckDB over the tables playlists,
-- challenge_playlists and challenge_holdouts registered as views.
SELECT slice_file,
       starts_with(lower(slice_file), 'slice') AND ends_with(lower(slice_file), '.json') AS is_slice,
       count(*) AS rows, count(DISTINCT pid) AS playlists
FROM playlists GROUP BY slice_file
