-- What becomes of each row of the three extracts.
-- uses: distinct_patients, distinct_encounters, distinct_observations
WITH ids AS (SELECT id, count(*) AS n FROM distinct_patients GROUP BY id),
judged AS (
    SELECT 'patients' AS table_name,
           CASE WHEN id IS NULL THEN 'null_key' WHEN n > 1 THEN 'conflicting_key'
               ELSE 'published' END AS outcome
    FROM distinct_patients LEFT JOIN ids USING (id)
    UNION ALL
    SELECT table_name, CASE WHEN patient IS NULL OR n = 1 THEN 'published'
                            WHEN n > 1 THEN 'held_patient' ELSE 'unknown_patient' END
    FROM (SELECT 'encounters' AS table_name, patient FROM distinct_encounters
          UNION ALL SELECT 'observations', patient FROM distinct_observations)
    LEFT JOIN ids ON id = patient
), repeated AS (
    (SELECT 'patients' AS table_name FROM patients UNION ALL SELECT 'encounters' FROM encounters
     UNION ALL SELECT 'observations' FROM observations)
    EXCEPT ALL SELECT table_name FROM judged
)
SELECT table_name, outcome, count(*) AS row_count
FROM (FROM judged UNION ALL SELECT table_name, 'repeated' FROM repeated) GROUP BY ALL
