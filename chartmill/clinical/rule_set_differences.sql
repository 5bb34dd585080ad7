-- Where the clinical tables and the mart disagree about an unambiguous patient.
-- uses: patient_mart, readmission_risk, quality_measures, care_gaps
WITH compared AS (
    SELECT patient_id,
           unnest(['risk_score', 'denominator', 'hospice', 'colonoscopy_gap', 'mammogram_gap'])
               AS measure,
           unnest([r.readmission_risk_score, in_denominator, excluded_flag,
                   colonoscopy_gap_flag, mammogram_gap_flag]) AS detail_value,
           unnest([m.readmission_risk_score, is_in_denominator_65_plus, is_hospice_excluded,
                   has_colonoscopy_gap, has_mammogram_gap]) AS mart_value
    FROM (FROM patient_mart QUALIFY count(*) OVER (PARTITION BY patient_id) = 1) m
    JOIN (FROM quality_measures QUALIFY count(*) OVER (PARTITION BY patient_id) = 1)
        USING (patient_id)
    LEFT JOIN readmission_risk r USING (patient_id)
    LEFT JOIN care_gaps USING (patient_id)
)
SELECT * FROM compared WHERE detail_value IS DISTINCT FROM mart_value
