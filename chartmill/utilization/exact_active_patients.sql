-- The true counts that approx_active_patients estimates.
-- uses: delivered_encounters
WITH seen AS (
    SELECT organization, patient, date_trunc('month', began)::DATE AS month
    FROM delivered_encounters WHERE patient IS NOT NULL AND began IS NOT NULL
)
SELECT m.organization AS organization_id, m.month AS visit_month,
       count(*) FILTER (s.month = m.month) AS visits,
       count(DISTINCT patient) FILTER (s.month = m.month) AS month_patients,
       count(DISTINCT patient) AS active_patients
FROM (SELECT DISTINCT organization, month FROM seen) m
JOIN seen s ON s.organization IS NOT DISTINCT FROM m.organization
    AND s.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY m.organization, m.month
