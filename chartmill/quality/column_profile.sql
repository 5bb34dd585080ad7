-- Counts and extremes of every extract column.
-- uses: read_cells
SELECT table_name, column_name, count(*) FILTER (cell IS NULL OR cell = '') AS null_count,
       count(*) FILTER (cell IN ('NA', 'null')) AS token_count,
       count(*) - null_count - token_count - count(v) AS blank_count, count(v) AS filled_count,
       count(DISTINCT v) AS distinct_count, count(truth) AS boolean_count,
       count(*) FILTER (is_integer) AS integer_count, count(number) AS number_count,
       count(moment) AS temporal_count, min(number) AS min_number, max(number) AS max_number,
       max(length(v))::INT AS max_length
FROM read_cells GROUP BY table_name, column_name
