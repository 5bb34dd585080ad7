-- Risk and gaps over all ids of each person who has several.
-- uses: patient_identity_clusters, readmission_risk, care_gaps
SELECT master_id, count(*) AS registrations,
       coalesce(sum(r.readmission_risk_score), 0)::BIGINT AS readmission_risk_score,
       coalesce(max(r.readmission_risk_score), 0) AS highest_single_score,
       (max(last_colonoscopy) >= DATE '2015-08-06' IS NOT TRUE)::INT AS colonoscopy_gap_flag,
       (max(last_mammogram) >= DATE '2023-08-06' IS NOT TRUE)::INT AS mammogram_gap_flag
FROM patient_identity_clusters
LEFT JOIN readmission_risk r USING (patient_id)
LEFT JOIN care_gaps USING (patient_id)
WHERE cluster_size > 1 GROUP BY master_id
