-- The distinct typed rows of the three extracts, as maps, and how many staged rows each stands for.
-- uses: staged_cells
SELECT table_name, map(names, cells) AS cell, map(names, types) AS type_of, count(*) AS copies
FROM (SELECT table_name, list(column_name ORDER BY column_name) AS names,
             list(sql_type ORDER BY column_name) AS types,
             list(staged ORDER BY column_name) AS cells
      FROM staged_cells GROUP BY table_name, row_no)
GROUP BY table_name, names, types, cells
