-- The values that a strict run of the models stops at.
-- uses: extract_cells
WITH typed AS (
    SELECT table_name, column_name, as_delivered(cell) AS v,
           CASE WHEN column_name IN ('birthdate', 'deathdate') THEN 'day'
                WHEN column_name IN ('start', 'stop', 'date') THEN 'time'
                WHEN column_name IN ('healthcare_expenses', 'healthcare_coverage',
                                     'base_encounter_cost', 'total_claim_cost', 'payer_coverage')
                    THEN 'number' END AS expected
    FROM extract_cells
)
SELECT table_name, column_name, v AS bad_value, expected, count(*) AS row_count
FROM typed
WHERE trim(v, ' ') <> '' AND CASE expected
    WHEN 'day' THEN regexp_full_match(v, '\d\d-\d\d-\d{4}|\d{4}-\d\d-\d\d') AND as_day(v) IS NULL
    WHEN 'time' THEN as_time(v) IS NULL
    WHEN 'number' THEN as_amount(v) IS NULL END
GROUP BY ALL
