-- The spread of the positive stays of each code.
-- uses: cleaned_encounters
WITH stays AS (
    SELECT code, micros, avg(micros) OVER same_code AS mean,
           stddev_samp(micros) OVER same_code AS sd
    FROM cleaned_encounters WHERE micros > 0 AND code IS NOT NULL
    WINDOW same_code AS (PARTITION BY code)
)
SELECT code AS procedure_code, count(*) AS stay_count, avg(micros) / 864e8 AS avg_los_days,
       stddev_samp(micros) / 864e8 AS stddev_los_days,
       quantile_cont(micros, 0.5) / 864e8 AS median_los_days,
       quantile_cont(micros, 0.9) / 864e8 AS p90_los_days,
       count(*) FILTER (micros - mean > 2 * sd) AS long_outliers,
       count(*) FILTER (mean - micros > 2 * sd) AS short_outliers
FROM stays GROUP BY code
