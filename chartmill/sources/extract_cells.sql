-- Every raw cell of the three extracts, with a number that tells its row.
SELECT 'patients' AS table_name, * FROM (SELECT row_number() OVER () AS row_no, * FROM patients)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'encounters', * FROM (SELECT row_number() OVER () AS row_no, * FROM encounters)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'observations', * FROM (SELECT row_number() OVER () AS row_no, * FROM observations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
