-- The first fault of each file, or its record counts.
-- uses: csv_records, normalize_headers
WITH judged AS (
    SELECT file_id, 'staging_' || as_name(source_name) AS table_name, CASE
        WHEN content IS NULL THEN 'missing'
        WHEN regexp_full_match(content, '\x{FEFF}?(\r?\n)*') THEN 'empty'
        WHEN file_id NOT IN (SELECT file_id FROM normalize_headers) THEN 'malformed'
        WHEN file_id NOT IN (SELECT file_id FROM csv_records) THEN 'empty'
        WHEN file_id IN (SELECT file_id FROM normalize_headers WHERE collides) THEN 'name_collision'
        WHEN file_id IN (SELECT file_id FROM csv_records WHERE shape = 'long') THEN 'long_record'
        ELSE 'loadable' END AS status
    FROM extract_files
)
SELECT file_id, table_name, status, count(*) FILTER (status = 'loadable') AS row_count,
       count(*) FILTER (status = 'loadable' AND shape = 'short') AS short_records
FROM judged LEFT JOIN csv_records USING (file_id) GROUP BY file_id, table_name, status
