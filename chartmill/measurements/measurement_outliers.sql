-- Values more than two deviations from the mean of their code and unit.
-- uses: delivered_observations
SELECT patient AS patient_id, taken AS observed_at, code, units, measured,
       avg(measured) OVER series AS group_mean, stddev_samp(measured) OVER series AS group_stddev,
       (measured - group_mean) / group_stddev AS z_score
FROM delivered_observations WHERE code IS NOT NULL AND measured IS NOT NULL
WINDOW series AS (PARTITION BY code, units)
QUALIFY min(measured) OVER series < max(measured) OVER series AND abs(z_score) > 2
