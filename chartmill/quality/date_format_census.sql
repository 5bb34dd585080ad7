-- The spellings in each date column.
-- uses: extract_cells
WITH texts AS (
    SELECT table_name, column_name, CASE WHEN cell <> 'NULL' THEN as_stripped(cell) END AS v,
           left(v, 10) AS opening
    FROM extract_cells WHERE column_name IN ('birthdate', 'deathdate', 'start', 'stop', 'date')
), days AS (
    SELECT *, as_time(v)::DATE AS iso, CASE WHEN v[3] = '-' THEN as_day(opening) END AS day_first,
           as_month_first(v) AS month_first
    FROM texts
)
SELECT table_name, column_name,
       CASE WHEN v IS NULL THEN 'missing'
            WHEN iso IS NOT NULL THEN
                CASE v[11] WHEN 'T' THEN 'iso_t' WHEN ' ' THEN 'iso_space' ELSE 'iso_date' END
            WHEN day_first IS NOT NULL THEN if(v = opening, 'day_first', 'day_first_prefix')
            WHEN month_first IS NOT NULL THEN 'month_first' ELSE 'unreadable' END AS shape,
       count(*) AS row_count, min(coalesce(iso, day_first, month_first)) AS earliest,
       max(coalesce(iso, day_first, month_first)) AS latest
FROM days GROUP BY ALL
