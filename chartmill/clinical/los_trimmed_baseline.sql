-- What is left of each code's positive stays after removing outliers ten times.
-- uses: cleaned_encounters
WITH RECURSIVE kept AS (
    SELECT 0 AS pass, code, micros FROM cleaned_encounters WHERE micros > 0 AND code IS NOT NULL
    UNION ALL
    SELECT pass + 1, code, micros
    FROM kept JOIN (
        SELECT code, avg(micros) AS mean, stddev_samp(micros) AS sd FROM kept GROUP BY code
    ) USING (code)
    WHERE pass < 10 AND abs(micros - mean) > 2 * sd IS NOT TRUE
), sizes AS (
    SELECT code, pass, count(*) AS n, avg(micros) AS mean, stddev_samp(micros) AS sd
    FROM kept GROUP BY code, pass
)
SELECT code AS procedure_code, max(n) AS stay_count, min(n) AS kept_count,
       (count(DISTINCT n) - 1)::INT AS rounds, max(mean) FILTER (pass = 10) / 864e8 AS avg_los_days,
       max(sd) FILTER (pass = 10) / 864e8 AS stddev_los_days
FROM sizes GROUP BY code
