-- recommend_by_title: reference result in DuckDB over the tables playlists and
-- challenge_playlists registered as views.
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
titled AS (
    SELECT pid, tracks, nullif(trim(regexp_replace(lower(name), '\s+', ' ', 'g')), '') AS title FROM slices
),
wanted AS (
    SELECT pid, list_transform(tracks, lambda t: t.track_uri) AS given,
           nullif(trim(regexp_replace(lower(name), '\s+', ' ', 'g')), '') AS title
    FROM challenge_playlists
),
held AS (SELECT pid, title, unnest(tracks).track_uri AS uri FROM titled WHERE title IS NOT NULL),
counts AS (SELECT title, uri, count(DISTINCT pid) AS playlists FROM held WHERE uri IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT w.pid, c.uri AS track_uri, c.playlists,
           CAST(row_number() OVER (PARTITION BY w.pid ORDER BY c.playlists DESC, v.idx) AS INTEGER) AS rank
    FROM wanted w JOIN counts c ON c.title = w.title JOIN vocab v ON v.level = 'track' AND v.uri = c.uri
    WHERE NOT coalesce(list_contains(w.given, c.uri), false)
)
SELECT pid, rank, track_uri, playlists FROM ranked WHERE rank <= 500
