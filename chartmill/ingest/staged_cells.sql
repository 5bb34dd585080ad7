-- Every cell of the three extracts with its column's inferred type, and its converted value as
-- text. Timestamps are cut to whole seconds.
-- uses: read_cells
WITH typed AS (
    SELECT table_name, column_name,
           'VARCHAR(' || greatest(max(length(v)), 10) || ')' AS as_text, CASE
        WHEN count(v) = 0 THEN as_text
        WHEN count(DISTINCT lower(v)) <= 4 AND count(truth) = count(v) THEN 'BOOLEAN'
        WHEN bool_and(is_integer) THEN CASE count(v)
            WHEN count(try_cast(v AS SMALLINT)) THEN 'SMALLINT'
            WHEN count(try_cast(v AS INTEGER)) THEN 'INTEGER'
            WHEN count(try_cast(v AS BIGINT)) THEN 'BIGINT' ELSE as_text END
        WHEN count(number) = count(v) THEN 'DOUBLE PRECISION'
        WHEN count(*) FILTER (moment::TIME = TIME '00:00:00') = count(v) THEN 'DATE'
        WHEN count(moment) >= 0.9 * count(v) THEN 'TIMESTAMP' ELSE as_text END AS sql_type
    FROM read_cells GROUP BY table_name, column_name
)
SELECT read_cells.*, sql_type, CASE
    WHEN sql_type = 'BOOLEAN' THEN truth::VARCHAR
    WHEN sql_type IN ('SMALLINT', 'INTEGER', 'BIGINT') THEN try_cast(v AS BIGINT)::VARCHAR
    WHEN sql_type = 'DOUBLE PRECISION'
        THEN regexp_replace(if(number = 0, 0, number)::VARCHAR, '\.0$', '')
    WHEN sql_type IN ('DATE', 'TIMESTAMP') THEN strftime(moment, '%Y-%m-%dT%H:%M:%S')
    ELSE v END AS staged
FROM read_cells JOIN typed USING (table_name, column_name)
