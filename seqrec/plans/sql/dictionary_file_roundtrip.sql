-- dictionary_file_roundtrip: reference result in DuckDB over the tables playlists,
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
titles AS (SELECT level, uri, max(name) AS title FROM occ GROUP BY level, uri),
dict AS (SELECT v.level, v.idx, v.uri, v.freq, t.title FROM vocab v JOIN titles t ON t.level = v.level AND t.uri = v.uri),
pairs_n AS (SELECT DISTINCT level, uri, name FROM occ WHERE name IS NOT NULL),
title_index AS (
    SELECT p.level, p.name, max(v.idx) AS idx, count(*) AS uris
    FROM pairs_n p JOIN vocab v ON v.level = p.level AND v.uri = p.uri GROUP BY p.level, p.name
)
SELECT d.level, d.idx, d.uri, d.title, d.idx AS uri_idx, ti.idx AS title_idx
FROM dict d LEFT JOIN title_index ti ON ti.level = d.level AND ti.name = d.title
