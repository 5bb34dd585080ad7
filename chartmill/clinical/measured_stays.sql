-- The positive stays as delivered, each with the mean and deviation of its code in microseconds.
-- uses: delivered_encounters
SELECT *, avg(micros) OVER same_code AS mean, stddev_samp(micros) OVER same_code AS deviation,
       (micros > mean + 2 * deviation IS TRUE)::INT AS is_long
FROM delivered_encounters WHERE micros > 0
WINDOW same_code AS (PARTITION BY code)
