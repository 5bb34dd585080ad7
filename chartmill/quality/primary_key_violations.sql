-- Null and repeated ids, with the columns in which their rows differ.
-- uses: distinct_patients, distinct_encounters
WITH keyed_cells AS (
    SELECT 'patients' AS table_name, * FROM distinct_patients
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT 'encounters', * FROM distinct_encounters
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (id))))
), spread AS (
    SELECT table_name, id, name, count(*) AS n, count(DISTINCT [cell]) AS spellings
    FROM keyed_cells GROUP BY ALL
)
SELECT table_name, id, if(id IS NULL, 'null_key', 'duplicate_key') AS violation, n AS row_count,
       coalesce(list(name ORDER BY name) FILTER (spellings > 1), []) AS differing_columns
FROM spread WHERE id IS NULL OR n > 1 GROUP BY table_name, id, n
