-- holdout_coverage: reference result in DuckDB over the tables playlists,
-- challenge_playlists and challenge_holdouts registered as views.
WITH slices AS (
    SELECT * FROM playlists
    WHERE starts_with(lower(slice_file), 'slice') AND ends_with(lower(slice_file), '.json')
),
entries AS (SELECT pid, slice_file, unnest(tracks) AS e FROM slices),
occ AS (
    SELECT pid, e.pos AS pos, 'track' AS level, e.track_uri AS uri, e.track_name AS name FROM entries WHERE e.track_uri IS NOT NULL
    UNION ALL
    SELECT pid, e.pos, 'artist', e.artist_uri, e.artist_name FROM entries WHERE e.artist_uri IS NOT NULL
    UNION ALL
    SELECT pid, e.pos, 'album', e.album_uri, e.album_name FROM entries WHERE e.album_uri IS NOT NULL
),
pop AS (SELECT level, uri, count(*) AS freq FROM occ GROUP BY level, uri),
vocab AS (
    SELECT level, uri, CAST(row_number() OVER (PARTITION BY level ORDER BY freq DESC, uri) - 1 AS INTEGER) AS idx, freq
    FROM pop
),
given AS (
    SELECT DISTINCT pid, unnest(tracks).track_uri AS track_uri FROM challenge_playlists
)
SELECT c.pid,
       count(h.pid) AS holdouts,
       count(h.pid) FILTER (WHERE h.track_uri IN (SELECT uri FROM vocab WHERE level = 'track')) AS known,
       count(h.pid) FILTER (WHERE EXISTS (SELECT 1 FROM given g WHERE g.pid = h.pid AND g.track_uri = h.track_uri)) AS in_seeds
FROM challenge_playlists c LEFT JOIN challenge_holdouts h ON h.pid = c.pid
GROUP BY c.pid
