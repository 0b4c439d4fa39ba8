-- merge_graph_increment: reference result in DuckDB over the tables playlists,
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
files AS (
    SELECT slice_file, row_number() OVER (ORDER BY slice_file) - 1 AS n, count(*) OVER () AS total
    FROM (SELECT DISTINCT slice_file FROM slices)
),
part_occ AS (
    SELECT o.pid, o.pos, o.level, o.uri, f.n < f.total // 2 AS old
    FROM (SELECT pid, slice_file, e.pos AS pos, 'track' AS level, e.track_uri AS uri FROM entries WHERE e.track_uri IS NOT NULL) o
    JOIN files f USING (slice_file)
),
part_enc AS (
    SELECT DISTINCT p.old, p.pid, p.pos, v.idx FROM part_occ p JOIN vocab v ON v.level = p.level AND v.uri = p.uri
),
part_seqs AS (SELECT old, pid, list(idx ORDER BY pos, idx) AS items FROM part_enc GROUP BY old, pid),
pairs_p1 AS (SELECT pid, items, unnest(range(len(items))) AS place FROM part_seqs),
pairs_p2 AS (SELECT pid, items, place, unnest(range(1, 5)) AS distance FROM pairs_p1),
pairs AS (
    SELECT pid, CAST(place AS INTEGER) AS place, CAST(distance AS INTEGER) AS distance,
           items[place + 1] AS src, items[place + 1 + distance] AS dst, CAST(5 - distance AS INTEGER) AS weight
    FROM pairs_p2 WHERE place + distance < len(items)
),
edges AS (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS score FROM pairs GROUP BY src, dst)
SELECT src, dst, score FROM edges WHERE score > 0
