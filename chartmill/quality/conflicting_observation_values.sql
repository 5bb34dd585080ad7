-- Each of several values for one patient, code, unit and time.
-- uses: cleaned_observations
SELECT *, count(*) OVER (PARTITION BY patient_id, code, units, observed_at) AS distinct_count
FROM (
    SELECT patient AS patient_id, code, units, taken AS observed_at, value, count(*) AS row_count
    FROM cleaned_observations
    WHERE patient IS NOT NULL AND code IS NOT NULL AND value IS NOT NULL AND taken IS NOT NULL
    GROUP BY ALL
)
QUALIFY distinct_count > 1
