-- The spacing of each patient's screening days.
-- uses: cleaned_observations
WITH done AS (
    SELECT patient, 'colonoscopy' AS screening, 10 AS years, taken::DATE AS day
    FROM cleaned_observations WHERE colonoscopy
    UNION
    SELECT patient, 'mammogram', 2, taken::DATE FROM cleaned_observations WHERE mammogram
), spaced AS (
    SELECT *, lag(day) OVER (PARTITION BY patient, screening ORDER BY day) AS earlier
    FROM done WHERE patient IS NOT NULL AND day IS NOT NULL
)
SELECT patient AS patient_id, screening, count(*) AS screening_days, min(day) AS first_done,
       max(day) AS last_done, max(day - earlier)::INT AS longest_gap_days,
       count(*) FILTER (earlier < day - to_years(years)) AS lapses
FROM spaced GROUP BY patient, screening
