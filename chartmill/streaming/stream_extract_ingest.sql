-- The files, records and filled cells of each staging table.
-- uses: extract_load_audit, loaded_cells
SELECT table_name, count(*) FILTER (status = 'loadable') AS files_loaded,
       count(*) FILTER (status <> 'loadable') AS files_rejected,
       sum(row_count)::BIGINT AS rows_loaded,
       (SELECT count(as_delivered(cell)) FROM loaded_cells c WHERE c.table_name = a.table_name)
           AS filled_cells
FROM extract_load_audit a GROUP BY table_name
