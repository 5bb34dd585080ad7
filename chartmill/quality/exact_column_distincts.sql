-- The true counts that approx_column_distincts estimates.
-- uses: extract_cells
SELECT table_name, column_name, count(v) AS filled_count, count(DISTINCT v) AS distinct_count
FROM (SELECT *, as_delivered(cell) AS v FROM extract_cells) GROUP BY ALL
