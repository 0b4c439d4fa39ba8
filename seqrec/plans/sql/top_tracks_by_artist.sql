-- top_tracks_by_artist: reference result in DuckDB over the tables playlists,
-- challenge_playlists and challenge_holdouts registered as views.
WITH slices AS (
    SELECT * FROM playlists
    WHERE starts_with(lower(slice_file), 'slice') AND ends_with(lower(slice_file), '.json')
),
entries AS (SELECT pid, slice_file, unnest(tracks) AS e FROM slices),
c AS (
    SELECT e.artist_uri AS artist_uri, e.track_uri AS track_uri, count(*) AS entries
    FROM entries WHERE e.artist_uri IS NOT NULL AND e.track_uri IS NOT NULL GROUP BY ALL
)
SELECT artist_uri, CAST(r AS INTEGER) AS rank, track_uri, entries
FROM (SELECT *, row_number() OVER (PARTITION BY artist_uri ORDER BY entries DESC, track_uri) AS r FROM c)
WHERE r <= 3
