-- One analytics row per patients row on 2025-08-06.
-- uses: delivered_patients, delivered_encounters, delivered_observations, last_visit_outlier
SELECT id AS patient_id, year(age(DATE '2025-08-06', born))::INT AS age_years, gender,
       marital AS marital_status, race, state,
       (SELECT 2 * count(*) FILTER (e.chronic) + 3 * count(*) FILTER (e.acute)
        FROM delivered_encounters e WHERE e.patient = p.id) AS readmission_risk_score,
       (SELECT v.is_los_outlier_last_visit FROM last_visit_outlier v
        WHERE v.patient_id = p.id) AS is_los_outlier_last_visit,
       ((born <= DATE '1960-08-06' AND died IS NULL) IS TRUE)::INT AS is_in_denominator_65_plus,
       (EXISTS (FROM delivered_observations WHERE patient = p.id AND hospice))::INT
           AS is_hospice_excluded,
       (NOT EXISTS (FROM delivered_observations
                    WHERE patient = p.id AND colonoscopy AND taken >= DATE '2015-08-06'))::INT
           AS has_colonoscopy_gap,
       (gender IS NOT DISTINCT FROM 'F'
        AND NOT EXISTS (FROM delivered_observations
                        WHERE patient = p.id AND mammogram AND taken >= DATE '2023-08-06'))::INT
           AS has_mammogram_gap
FROM delivered_patients p
