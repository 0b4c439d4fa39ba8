-- graph_law_check: reference result in DuckDB over the tables playlists,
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
s_track_enc AS (
    SELECT DISTINCT o.pid, o.pos, v.idx FROM occ o JOIN vocab v ON v.level = o.level AND v.uri = o.uri
    WHERE o.level = 'track'
),
s_track AS (SELECT pid, list(idx ORDER BY pos, idx) AS items FROM s_track_enc GROUP BY pid),
p_track_p1 AS (SELECT pid, items, unnest(range(len(items))) AS place FROM s_track),
p_track_p2 AS (SELECT pid, items, place, unnest(range(1, 5)) AS distance FROM p_track_p1),
p_track AS (
    SELECT pid, CAST(place AS INTEGER) AS place, CAST(distance AS INTEGER) AS distance,
           items[place + 1] AS src, items[place + 1 + distance] AS dst, CAST(5 - distance AS INTEGER) AS weight
    FROM p_track_p2 WHERE place + distance < len(items)
),
e_track AS (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS score FROM p_track GROUP BY src, dst),
s_artist_enc AS (
    SELECT DISTINCT o.pid, o.pos, v.idx FROM occ o JOIN vocab v ON v.level = o.level AND v.uri = o.uri
    WHERE o.level = 'artist'
),
s_artist AS (SELECT pid, list(idx ORDER BY pos, idx) AS items FROM s_artist_enc GROUP BY pid),
p_artist_p1 AS (SELECT pid, items, unnest(range(len(items))) AS place FROM s_artist),
p_artist_p2 AS (SELECT pid, items, place, unnest(range(1, 5)) AS distance FROM p_artist_p1),
p_artist AS (
    SELECT pid, CAST(place AS INTEGER) AS place, CAST(distance AS INTEGER) AS distance,
           items[place + 1] AS src, items[place + 1 + distance] AS dst, CAST(5 - distance AS INTEGER) AS weight
    FROM p_artist_p2 WHERE place + distance < len(items)
),
e_artist AS (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS score FROM p_artist GROUP BY src, dst),
s_album_enc AS (
    SELECT DISTINCT o.pid, o.pos, v.idx FROM occ o JOIN vocab v ON v.level = o.level AND v.uri = o.uri
    WHERE o.level = 'album'
),
s_album AS (SELECT pid, list(idx ORDER BY pos, idx) AS items FROM s_album_enc GROUP BY pid),
p_album_p1 AS (SELECT pid, items, unnest(range(len(items))) AS place FROM s_album),
p_album_p2 AS (SELECT pid, items, place, unnest(range(1, 5)) AS distance FROM p_album_p1),
p_album AS (
    SELECT pid, CAST(place AS INTEGER) AS place, CAST(distance AS INTEGER) AS distance,
           items[place + 1] AS src, items[place + 1 + distance] AS dst, CAST(5 - distance AS INTEGER) AS weight
    FROM p_album_p2 WHERE place + distance < len(items)
),
e_album AS (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS score FROM p_album GROUP BY src, dst)
SELECT 'track' AS level, t.total_score, l.expected_score, t.total_score = l.expected_score AS consistent
FROM (SELECT CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score FROM e_track) t,
     (SELECT CAST(coalesce(sum(4 * greatest(len(items) - 1, 0) + 3 * greatest(len(items) - 2, 0)
                              + 2 * greatest(len(items) - 3, 0) + greatest(len(items) - 4, 0)), 0) AS BIGINT) AS expected_score
      FROM s_track) l
UNION ALL
SELECT 'artist' AS level, t.total_score, l.expected_score, t.total_score = l.expected_score AS consistent
FROM (SELECT CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score FROM e_artist) t,
     (SELECT CAST(coalesce(sum(4 * greatest(len(items) - 1, 0) + 3 * greatest(len(items) - 2, 0)
                              + 2 * greatest(len(items) - 3, 0) + greatest(len(items) - 4, 0)), 0) AS BIGINT) AS expected_score
      FROM s_artist) l
UNION ALL
SELECT 'album' AS level, t.total_score, l.expected_score, t.total_score = l.expected_score AS consistent
FROM (SELECT CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score FROM e_album) t,
     (SELECT CAST(coalesce(sum(4 * greatest(len(items) - 1, 0) + 3 * greatest(len(items) - 2, 0)
                              + 2 * greatest(len(items) - 3, 0) + greatest(len(items) - 4, 0)), 0) AS BIGINT) AS expected_score
      FROM s_album) l
