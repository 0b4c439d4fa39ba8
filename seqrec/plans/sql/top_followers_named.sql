-- top_followers_named: reference result in DuckDB over the tables playlists,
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
seqs AS (SELECT pid, list(idx ORDER BY pos, idx) AS items FROM seqs_enc GROUP BY pid),
pairs_p1 AS (SELECT pid, items, unnest(range(len(items))) AS place FROM seqs),
pairs_p2 AS (SELECT pid, items, place, unnest(range(1, 5)) AS distance FROM pairs_p1),
pairs AS (
    SELECT pid, CAST(place AS INTEGER) AS place, CAST(distance AS INTEGER) AS distance,
           items[place + 1] AS src, items[place + 1 + distance] AS dst, CAST(5 - distance AS INTEGER) AS weight
    FROM pairs_p2 WHERE place + distance < len(items)
),
edges AS (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS score FROM pairs GROUP BY src, dst),
titles AS (SELECT level, uri, max(name) AS title FROM occ GROUP BY level, uri),
dict AS (SELECT v.level, v.idx, v.uri, v.freq, t.title FROM vocab v JOIN titles t ON t.level = v.level AND t.uri = v.uri),
top AS (
    SELECT src, CAST(r AS INTEGER) AS rank, dst, score
    FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY score DESC, dst) AS r FROM edges) WHERE r <= 10
)
SELECT s.uri AS src_uri, t.rank, d.uri AS dst_uri, d.title AS dst_title, t.score
FROM top t
JOIN (SELECT idx, uri FROM dict WHERE level = 'track') s ON s.idx = t.src
JOIN (SELECT idx, uri, title FROM dict WHERE level = 'track') d ON d.idx = t.dst
