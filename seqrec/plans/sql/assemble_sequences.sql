-- assemble_sequences: reference result in DuckDB over the tables playlists,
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
seqs_enc AS (
    SELECT DISTINCT o.pid, o.pos, v.idx FROM occ o JOIN vocab v ON v.level = o.level AND v.uri = o.uri
    WHERE o.level = 'track'
),
seqs AS (SELECT pid, list(idx ORDER BY pos, idx) AS items FROM seqs_enc GROUP BY pid)
SELECT pid, items, CAST(len(items) AS INTEGER) AS length FROM seqs
