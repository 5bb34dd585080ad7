-- The last blood pressure and blood sugar strictly before each encounter.
-- uses: cleaned_encounters, cleaned_observations
WITH readings AS (
    SELECT patient, code, taken, max(measured) AS reading FROM cleaned_observations
    WHERE taken IS NOT NULL AND measured IS NOT NULL GROUP BY ALL
)
SELECT e.id AS encounter_id, e.patient AS patient_id, e.began AS start_timestamp,
       p.taken AS pressure_at, p.reading AS pressure, s.taken AS sugar_at, s.reading AS sugar
FROM (FROM cleaned_encounters WHERE patient IS NOT NULL AND began IS NOT NULL) e
ASOF LEFT JOIN (FROM readings WHERE code = '7101-1') p
    ON e.patient = p.patient AND e.began > p.taken
ASOF LEFT JOIN (FROM readings WHERE code = '72011-3') s
    ON e.patient = s.patient AND e.began > s.taken
