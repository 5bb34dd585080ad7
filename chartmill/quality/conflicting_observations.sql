-- Several values for one patient, code, unit and time.
-- uses: cleaned_observations
SELECT patient AS patient_id, code, units, taken AS observed_at, count(*) AS row_count,
       list_sort(list(DISTINCT value)) AS distinct_values
FROM cleaned_observations
WHERE patient IS NOT NULL AND code IS NOT NULL AND value IS NOT NULL AND taken IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT value) > 1
