-- Every cell of the three extracts, stripped, with all that it can be read as.
-- uses: extract_cells
SELECT *, CASE WHEN lower(v) IN ('true', 't', '1', 'yes', 'y', 'male', 'm') THEN true
               WHEN lower(v) IN ('false', 'f', '0', 'no', 'n', 'female') THEN false END AS truth,
       regexp_full_match(v, '[+-]?\d+') AS is_integer, as_number(v) AS number,
       coalesce(as_time(v), as_day(v), as_month_first(v)) AS moment
FROM (SELECT *, as_stripped(cell) AS v FROM extract_cells)
