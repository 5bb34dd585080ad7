-- Screenings that are valid on 2025-08-06 but no longer 180 days later.
-- uses: patient_mart, delivered_observations
WITH latest AS (
    SELECT patient, 'colonoscopy' AS screening, 10 AS years, max(taken) AS last_done_at
    FROM delivered_observations WHERE colonoscopy GROUP BY patient
    UNION ALL
    SELECT patient, 'mammogram', 2, max(taken)
    FROM delivered_observations WHERE mammogram GROUP BY patient
)
SELECT DISTINCT patient_id, screening, last_done_at
FROM patient_mart JOIN latest ON patient = patient_id
WHERE is_in_denominator_65_plus = 1 AND is_hospice_excluded = 0
  AND (screening = 'colonoscopy' OR gender = 'F')
  AND last_done_at >= DATE '2025-08-06' - to_years(years)
  AND last_done_at < DATE '2025-08-06' + 180 - to_years(years)
