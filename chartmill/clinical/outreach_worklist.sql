-- Each state's 100 highest-risk eligible patients with an open gap.
-- uses: patient_mart
WITH candidates AS (
    SELECT state, patient_id, readmission_risk_score,
           max(has_colonoscopy_gap) AS has_colonoscopy_gap,
           max(has_mammogram_gap) AS has_mammogram_gap
    FROM patient_mart m
    WHERE patient_id IS NOT NULL AND is_in_denominator_65_plus = 1 AND is_hospice_excluded = 0
      AND m.has_colonoscopy_gap + m.has_mammogram_gap > 0
    GROUP BY ALL
)
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY readmission_risk_score DESC, patient_id)::INT
           AS list_rank,
       * EXCLUDE (state)
FROM candidates QUALIFY list_rank <= 100
