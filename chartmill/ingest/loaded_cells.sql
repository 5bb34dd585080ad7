-- Every raw cell of the loadable files.
-- uses: extract_load_audit, csv_records, normalize_headers
SELECT file_id, table_name, column_name, fields[ordinal] AS cell
FROM csv_records JOIN normalize_headers USING (file_id)
WHERE file_id IN (SELECT file_id FROM extract_load_audit WHERE status = 'loadable')
