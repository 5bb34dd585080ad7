-- Patients with a positive claim total, dearest first.
-- uses: cleaned_encounters, readmission_risk
WITH totals AS (
    SELECT patient AS patient_id, sum(as_amount(total_claim_cost)) AS claim_total
    FROM cleaned_encounters GROUP BY patient HAVING claim_total > 0
)
SELECT patient_id, claim_total, rank() OVER dearest AS cost_rank,
       (sum(claim_total) OVER dearest)::DOUBLE / (sum(claim_total) OVER ())::DOUBLE
           AS cumulative_share,
       readmission_risk_score AS risk_score
FROM totals JOIN readmission_risk USING (patient_id)
WINDOW dearest AS (ORDER BY claim_total DESC)
