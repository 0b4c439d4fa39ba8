-- build_recency_graph: reference result in DuckDB over the tables playlists and
-- playlist_additions registered as views.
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
span AS (SELECT min(added_at) AS oldest, max(added_at) AS newest FROM playlist_additions),
joined AS (SELECT pid, track_uri AS uri, min(added_at) AS added_at FROM playlist_additions GROUP BY ALL),
seqs_enc AS (
    SELECT DISTINCT o.pid, o.pos, v.idx, epoch_us(coalesce(j.added_at, s.oldest)) AS joined_at
    FROM occ o JOIN vocab v ON v.level = o.level AND v.uri = o.uri
    LEFT JOIN joined j ON j.pid = o.pid AND j.uri = o.uri CROSS JOIN span s
    WHERE o.level = 'track'
),
places AS (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY pos, idx) AS place FROM seqs_enc),
pairs AS (
    SELECT a.idx AS src, b.idx AS dst, 5 - (b.place - a.place) AS weight, greatest(a.joined_at, b.joined_at) AS met_at
    FROM places a JOIN places b ON a.pid = b.pid AND b.place - a.place BETWEEN 1 AND 4
)
SELECT src, dst, sum(weight * pow(0.5, coalesce((epoch_us(newest) - met_at) / 86400e6, 0) / 365)) AS score
FROM pairs CROSS JOIN span GROUP BY src, dst
