-- challenge_bucket_stats: reference result in DuckDB over the tables playlists,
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
)
SELECT c.num_samples, count(*) AS queries,
       count(*) FILTER (WHERE len(c.tracks) = q.num_unknown) AS cold,
       CAST(sum(q.num_unknown) AS BIGINT) AS unknown_seeds, CAST(sum(c.num_holdouts) AS BIGINT) AS holdouts
FROM challenge_playlists c JOIN queries q USING (pid) GROUP BY c.num_samples
