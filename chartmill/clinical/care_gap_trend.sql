-- The denominator, exclusions and gaps as they stood at each year end from 2015 to 2024.
-- uses: delivered_patients, delivered_observations
WITH year_ends AS (SELECT make_date(y, 12, 31) AS as_of FROM range(2015, 2025) years(y)),
members AS (
    SELECT as_of, gender, known.*
    FROM year_ends
    JOIN delivered_patients p ON born <= as_of - INTERVAL 65 YEAR AND died <= as_of IS NOT TRUE,
    LATERAL (
        SELECT bool_or(hospice) AS hospice, max(taken) FILTER (colonoscopy) AS colonoscopy,
               max(taken) FILTER (mammogram) AS mammogram
        FROM delivered_observations WHERE patient = p.id AND taken::DATE <= as_of
    ) known
)
SELECT as_of, count(m.as_of) AS denominator, count(m.as_of) FILTER (hospice) AS excluded,
       count(m.as_of) FILTER (colonoscopy >= as_of - INTERVAL 10 YEAR IS NOT TRUE)
           AS colonoscopy_gaps,
       count(m.as_of) FILTER (gender = 'F' AND mammogram >= as_of - INTERVAL 2 YEAR IS NOT TRUE)
           AS mammogram_gaps
FROM year_ends LEFT JOIN members m USING (as_of) GROUP BY as_of
