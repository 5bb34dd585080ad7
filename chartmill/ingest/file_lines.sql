-- The records of every well-formed file, numbered from 0 for the header.
-- A file is well formed if cutting it into fields, each with what ends it, leaves nothing over.
WITH cut AS (
    SELECT file_id, regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10) AS text,
           regexp_extract_all(text, '("([^"]|"")*"|[^",\r\n]*)(,|\r?\n)') AS pieces
    FROM extract_files
), pieces AS (
    SELECT file_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM cut WHERE array_to_string(pieces, '') = text
), fields AS (
    SELECT *, regexp_replace(piece, '(,|\r?\n)$', '') AS written,
           count(*) FILTER (ends_with(piece, chr(10))) OVER (
               PARTITION BY file_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM pieces
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line) - 1)::INT AS record_no,
       list(if(written[1] = '"', replace(written[2:-2], '""', '"'), written) ORDER BY place)
           AS fields
FROM fields GROUP BY file_id, line HAVING count(*) > 1 OR max(written) <> ''
