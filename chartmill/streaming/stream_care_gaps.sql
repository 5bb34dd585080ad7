-- Every registered id's latest screenings, with the mart's flags.
-- uses: patient_mart, delivered_observations
SELECT patient_id,
       (SELECT max(taken) FROM delivered_observations WHERE patient = patient_id AND colonoscopy)
           AS last_colonoscopy_at,
       (SELECT max(taken) FROM delivered_observations WHERE patient = patient_id AND mammogram)
           AS last_mammogram_at,
       max(has_colonoscopy_gap) AS has_colonoscopy_gap, max(has_mammogram_gap) AS has_mammogram_gap,
       max(is_hospice_excluded) AS is_hospice_excluded
FROM patient_mart WHERE patient_id IS NOT NULL GROUP BY patient_id
