-- catalog_statistics: reference result in DuckDB over the tables playlists,
-- challenge_playlists and challenge_holdouts registered as views.
WITH slices AS (
    SELECT * FROM playlists
    WHERE starts_with(lower(slice_file), 'slice') AND ends_with(lower(slice_file), '.json')
),
entries AS (SELECT pid, slice_file, unnest(tracks) AS e FROM slices)
SELECT
    (SELECT count(DISTINCT slice_file) FROM slices) AS slice_files,
    (SELECT count(*) FROM slices) AS rows,
    (SELECT count(DISTINCT pid) FROM slices) AS playlists,
    (SELECT count(*) FROM slices WHERE len(tracks) = 0) AS empty_rows,
    (SELECT count(*) FROM entries) AS entries,
    (SELECT count(DISTINCT e.track_uri) FROM entries) AS tracks,
    (SELECT count(DISTINCT e.artist_uri) FROM entries) AS artists,
    (SELECT count(DISTINCT e.album_uri) FROM entries) AS albums
