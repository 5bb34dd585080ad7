-- The normalised name of every header field.
-- uses: file_lines
SELECT file_id, ordinal, 'staging_' || as_name(source_name) AS table_name, raw_name,
       as_name(raw_name) AS column_name,
       count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM (SELECT file_id, unnest(fields) AS raw_name, generate_subscripts(fields, 1)::INT AS ordinal
      FROM file_lines WHERE record_no = 0)
JOIN extract_files USING (file_id)
