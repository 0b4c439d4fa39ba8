-- filtered_projection: reference result in DuckDB over the tables playlists,
-- challenge_playlists and challenge_holdouts registered as views.
WITH slices AS (
    SELECT * FROM playlists
    WHERE starts_with(lower(slice_file), 'slice') AND ends_with(lower(slice_file), '.json')
)
SELECT pid, e.pos AS pos, e.track_uri AS track_uri
FROM (SELECT pid, unnest(tracks) AS e FROM slices WHERE modified_at >= TIMESTAMPTZ '2017-01-01 00:00:00+00')
