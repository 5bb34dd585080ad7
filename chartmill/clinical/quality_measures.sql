-- The 65-plus denominator on 2025-08-06, and the hospice exclusions.
-- uses: cleaned_patients, cleaned_observations
SELECT id AS patient_id, year(age(DATE '2025-08-06', born))::INT AS age_years,
       ((age_years >= 65 AND died IS NULL) IS TRUE)::INT AS in_denominator,
       (EXISTS (FROM cleaned_observations o WHERE o.patient = p.id AND o.hospice))::INT
           AS excluded_flag
FROM cleaned_patients p
