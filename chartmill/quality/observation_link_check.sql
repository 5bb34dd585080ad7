-- The first fault in each observation's link to its encounter.
-- uses: cleaned_encounters, cleaned_observations
WITH judged AS (
    SELECT category, patient, CASE
        WHEN encounter IS NULL THEN 'no_encounter'
        WHEN NOT EXISTS (FROM cleaned_encounters e WHERE e.id = o.encounter)
            THEN 'unknown_encounter'
        WHEN NOT EXISTS (FROM cleaned_encounters e WHERE e.id = o.encounter
            AND e.patient = o.patient) THEN 'other_patient'
        WHEN taken IS NULL OR NOT EXISTS (FROM cleaned_encounters e WHERE e.id = o.encounter
            AND e.patient = o.patient AND micros IS NOT NULL) THEN 'untimed'
        WHEN NOT EXISTS (FROM cleaned_encounters e WHERE e.id = o.encounter
            AND e.patient = o.patient AND o.taken BETWEEN began AND ended) THEN 'outside_stay'
        ELSE 'ok' END AS status
    FROM cleaned_observations o
)
SELECT category, status, count(*) AS observation_count, count(DISTINCT patient) AS patient_count
FROM judged GROUP BY ALL
