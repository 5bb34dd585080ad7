-- The last two reading times of each patient, code and unit.
-- uses: cleaned_observations
WITH times AS (
    SELECT patient, code, units, taken, max(measured) AS reading FROM cleaned_observations
    WHERE patient IS NOT NULL AND code IS NOT NULL AND taken IS NOT NULL AND measured IS NOT NULL
    GROUP BY ALL
)
SELECT patient AS patient_id, code, units, count(*) AS reading_times,
       max(taken) AS latest_at, list(reading ORDER BY taken DESC)[1] AS latest_value,
       list(taken ORDER BY taken DESC)[2] AS previous_at,
       list(reading ORDER BY taken DESC)[2] AS previous_value
FROM times GROUP BY patient, code, units
