-- The data records of every well-formed file, filled up to the header's width.
-- uses: file_lines
SELECT r.file_id, r.record_no,
       list_resize(r.fields, greatest(len(r.fields), len(h.fields))) AS fields,
       CASE sign(len(r.fields) - len(h.fields))
           WHEN -1 THEN 'short' WHEN 1 THEN 'long' ELSE 'ok' END AS shape
FROM file_lines r JOIN file_lines h ON h.file_id = r.file_id AND h.record_no = 0
WHERE r.record_no > 0
