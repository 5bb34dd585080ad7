-- Every stay, in whole seconds, against the stays with the same code.
-- uses: cleaned_encounters
WITH stays AS (
    SELECT patient, code,
           epoch(date_trunc('second', ended)) - epoch(date_trunc('second', began)) AS s
    FROM cleaned_encounters WHERE micros IS NOT NULL
), norms AS (SELECT code, avg(s) AS mean, stddev_samp(s) AS deviation FROM stays GROUP BY code)
SELECT patient AS patient_id, code AS procedure_code, s / 86400 AS los_days,
       mean / 86400 AS avg_los_days, deviation / 86400 AS stddev_los_days,
       (abs(s - mean) > 2 * deviation IS TRUE)::INT AS los_outlier_flag
FROM stays LEFT JOIN norms USING (code)
