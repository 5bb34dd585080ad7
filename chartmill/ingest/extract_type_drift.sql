-- The type that each loadable file would give each of its columns.
-- uses: loaded_cells
WITH readings AS (
    SELECT *, as_number(v) AS number, coalesce(as_time(v), as_day(v), as_month_first(v)) AS moment
    FROM (SELECT *, as_stripped(cell) AS v FROM loaded_cells)
), typed AS (
    SELECT file_id, table_name, column_name, CASE
        WHEN count(v) = 0 THEN 'VARCHAR'
        WHEN count(DISTINCT lower(v)) <= 4 AND bool_and(lower(v) IN (
            'true', 't', '1', 'yes', 'y', 'male', 'm', 'false', 'f', '0', 'no', 'n', 'female'
        )) THEN 'BOOLEAN'
        WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) THEN CASE count(v)
            WHEN count(try_cast(v AS SMALLINT)) THEN 'SMALLINT'
            WHEN count(try_cast(v AS INTEGER)) THEN 'INTEGER'
            WHEN count(try_cast(v AS BIGINT)) THEN 'BIGINT' ELSE 'VARCHAR' END
        WHEN count(number) = count(v) THEN 'DOUBLE PRECISION'
        WHEN count(*) FILTER (moment::TIME = TIME '00:00:00') = count(v) THEN 'DATE'
        WHEN count(moment) >= 0.9 * count(v) THEN 'TIMESTAMP' ELSE 'VARCHAR' END AS sql_type
    FROM readings GROUP BY file_id, table_name, column_name
)
SELECT table_name, column_name, sql_type, count(*) AS file_count, min(file_id) AS first_file_id,
       count(*) OVER (PARTITION BY table_name, column_name) > 1 AS drifts
FROM typed GROUP BY table_name, column_name, sql_type
