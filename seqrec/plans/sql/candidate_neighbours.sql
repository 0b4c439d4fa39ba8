-- candidate_neighbours: reference result in DuckDB over the tables playlists,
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
cq_e AS (SELECT pid, unnest(tracks) AS e FROM challenge_playlists),
cq_j AS (
    SELECT cq_e.pid, cq_e.e.pos AS pos, v.idx
    FROM cq_e LEFT JOIN (SELECT uri, idx FROM vocab WHERE level = 'track') v ON v.uri = cq_e.e.track_uri
),
cq_a AS (
    SELECT pid, list(idx ORDER BY pos, idx) FILTER (WHERE idx IS NOT NULL) AS seeds,
           count(*) FILTER (WHERE idx IS NULL) AS num_unknown
    FROM cq_j GROUP BY pid
),
queries AS (
    SELECT c.pid, coalesce(a.seeds, []::INTEGER[]) AS seeds, CAST(coalesce(a.num_unknown, 0) AS INTEGER) AS num_unknown
    FROM challenge_playlists c LEFT JOIN cq_a a USING (pid)
),
pool AS (SELECT idx FROM vocab WHERE level = 'track' AND idx < 1000),
pools AS (
    SELECT c.pid, p.idx,
           CAST(row_number() OVER (PARTITION BY c.pid ORDER BY md5('42:' || CAST(c.pid AS VARCHAR) || ':' || CAST(p.idx AS VARCHAR)), p.idx) AS INTEGER) AS pool_rank
    FROM challenge_playlists c, pool p
),
cold AS (
    SELECT q.pid,
           CASE WHEN len(q.seeds) = 0
                THEN coalesce((SELECT list(p.idx ORDER BY p.pool_rank) FROM pools p WHERE p.pid = q.pid AND p.pool_rank <= 5), []::INTEGER[])
                ELSE q.seeds END AS seeds,
           len(q.seeds) = 0 AS cold
    FROM queries q
),
qs AS (SELECT DISTINCT pid, unnest(seeds) AS seed, seeds FROM cold)
SELECT pid, seed, CAST(r AS INTEGER) AS rank, dst, score
FROM (
    SELECT qs.pid, qs.seed, e.dst, e.score,
           row_number() OVER (PARTITION BY qs.pid, qs.seed ORDER BY e.score DESC, e.dst) AS r
    FROM qs JOIN edges e ON e.src = qs.seed
    WHERE NOT list_contains(qs.seeds, e.dst)
) WHERE r <= 500
