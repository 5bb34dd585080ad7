-- The observations behind each hospice exclusion.
-- uses: cleaned_observations
SELECT patient AS patient_id, count(*) FILTER (code IN ('Z66', 'Z51.5')) AS coded_count,
       count(*) - coded_count AS keyword_only_count,
       min(taken) AS first_evidence_at, max(taken) AS last_evidence_at
FROM cleaned_observations WHERE hospice AND patient IS NOT NULL GROUP BY patient
