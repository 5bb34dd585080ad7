-- Rows whose patient is not registered.
-- uses: distinct_patients, distinct_encounters, distinct_observations
SELECT table_name, patient AS patient_id, count(*) AS row_count
FROM (SELECT 'encounters' AS table_name, patient FROM distinct_encounters
      UNION ALL SELECT 'observations', patient FROM distinct_observations)
WHERE patient IS NOT NULL AND NOT EXISTS (FROM distinct_patients WHERE id = patient)
GROUP BY ALL
