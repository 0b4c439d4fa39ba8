-- encode_artist_album_shards: reference result in DuckDB over the table playlists registered as a view.
WITH entries AS (
    SELECT pid, unnest(tracks) AS e FROM playlists
    WHERE starts_with(lower(slice_file), 'slice') AND ends_with(lower(slice_file), '.json')
),
occ AS (
    SELECT 'artist' AS level, pid, e.pos AS pos, e.artist_uri AS uri FROM entries WHERE e.artist_uri IS NOT NULL
    UNION ALL
    SELECT 'album', pid, e.pos, e.album_uri FROM entries WHERE e.album_uri IS NOT NULL
),
vocab AS (
    SELECT level, uri, CAST(row_number() OVER (PARTITION BY level ORDER BY count(*) DESC, uri) - 1 AS INTEGER) AS idx
    FROM occ GROUP BY level, uri
),
places AS (SELECT DISTINCT level, pid, pos, idx FROM occ JOIN vocab USING (level, uri)),
numbered AS (
    SELECT level, pid, list(idx ORDER BY pos, idx) AS items, (row_number() OVER (PARTITION BY level ORDER BY pid) - 1) // 1000 AS shard
    FROM places GROUP BY level, pid
)
SELECT level, pid, (shard * 1000) || '-' || (shard * 1000 + 999) AS shard, items FROM numbered
