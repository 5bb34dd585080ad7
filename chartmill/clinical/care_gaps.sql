-- Screening gaps on 2025-08-06, from times written with T and from leading day-first dates.
-- uses: cleaned_observations
WITH dated AS (
    SELECT *, CASE WHEN date[11] = 'T' AND taken IS NOT NULL THEN taken::DATE
                   WHEN date[3] = '-' THEN as_day(opening) END AS day
    FROM (SELECT *, left(date, 10) AS opening FROM cleaned_observations)
), latest AS (
    SELECT patient, max(day) FILTER (colonoscopy) AS last_colonoscopy,
           max(day) FILTER (mammogram) AS last_mammogram
    FROM dated GROUP BY patient
)
SELECT patient AS patient_id,
       (last_colonoscopy >= DATE '2015-08-06' IS NOT TRUE)::INT AS colonoscopy_gap_flag,
       (last_mammogram >= DATE '2023-08-06' IS NOT TRUE)::INT AS mammogram_gap_flag,
       last_colonoscopy, last_mammogram
FROM latest
