-- The values that lose something when their column gets its inferred type.
-- uses: staged_cells
SELECT table_name, column_name, sql_type, CASE
           WHEN staged IS NULL THEN 'unreadable'
           WHEN moment IS NOT NULL THEN
               if(regexp_matches(v, '[+-]\d\d:\d\d$') AND v[-5:] <> '00:00', 'zone', NULL)
           WHEN holds_sexes AND lower(v) IN ('male', 'm', 'female', 'f') THEN 'sex'
           WHEN regexp_matches(v, '^[+-]?0\d') THEN 'leading_zeros' END AS loss,
       count(*) AS row_count
FROM (SELECT *, bool_or(lower(v) IN ('male', 'm', 'female'))
                    OVER (PARTITION BY table_name, column_name) AS holds_sexes
      FROM staged_cells)
WHERE v IS NOT NULL AND sql_type NOT LIKE 'VARCHAR%' AND loss IS NOT NULL
GROUP BY 1, 2, 3, 4
