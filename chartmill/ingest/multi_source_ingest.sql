-- The columns of the staging table of each source.
-- uses: loaded_cells, extract_load_audit
SELECT table_name, column_name, count(DISTINCT file_id) AS files_with_column, records AS row_count,
       records - count(v) AS null_count, coalesce(sum(length(v)), 0)::BIGINT AS total_length
FROM (SELECT *, as_delivered(cell) AS v FROM loaded_cells)
JOIN (SELECT table_name, sum(row_count)::BIGINT AS records FROM extract_load_audit GROUP BY ALL)
    USING (table_name)
GROUP BY table_name, column_name, records
