-- first_slices: reference result in DuckDB over the tables playlists,
-- challenge_playlists and challenge_holdouts registered as views.
WITH slices AS (
    SELECT * FROM playlists
    WHERE starts_with(lower(slice_file), 'slice') AND ends_with(lower(slice_file), '.json')
),
first_files AS (
    SELECT slice_file, file_rank, rows FROM (
        SELECT slice_file, CAST(row_number() OVER (ORDER BY slice_file) AS INTEGER) AS file_rank, count(*) AS rows
        FROM slices GROUP BY slice_file
    ) WHERE file_rank <= 10
)
SELECT slice_file, file_rank, rows FROM first_files
