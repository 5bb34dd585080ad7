-- All values of each code and unit, which approx_measurement_percentiles picks from.
-- uses: delivered_observations
SELECT code, units, list(measured ORDER BY measured) AS ascending
FROM delivered_observations WHERE code IS NOT NULL AND measured IS NOT NULL GROUP BY ALL
