-- Rows in, rows out and nulls of each transformed table.
-- uses: transformed_rows
SELECT 'transformed_' || table_name AS table_name, sum(copies)::BIGINT AS rows_in,
       count(*) AS rows_out,
       sum(cardinality(cell) - list_count(map_values(cell)))::BIGINT AS null_cells
FROM transformed_rows GROUP BY 1
