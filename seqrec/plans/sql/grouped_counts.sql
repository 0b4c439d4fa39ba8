-- grouped_counts: reference result in DuckDB over the tables playlists,
-- challenge_playlists and challenge_holdouts registered as views.
WITH slices AS (
    SELECT * FROM playlists
    WHERE starts_with(lower(slice_file), 'slice') AND ends_with(lower(slice_file), '.json')
),
entries AS (SELECT pid, slice_file, unnest(tracks) AS e FROM slices)
SELECT artist_uri, count(*) AS playlists
FROM (SELECT DISTINCT pid, e.artist_uri AS artist_uri FROM entries) GROUP BY artist_uri
