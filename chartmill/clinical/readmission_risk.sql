-- Two points per chronic and three per acute encounter.
-- uses: cleaned_encounters
SELECT patient AS patient_id, count(*) FILTER (chronic) AS chronic_count,
       count(*) FILTER (acute) AS acute_count,
       2 * chronic_count + 3 * acute_count AS readmission_risk_score
FROM cleaned_encounters GROUP BY patient
