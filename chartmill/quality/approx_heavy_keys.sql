-- The patients, encounters and codes on at least 1% of the observations.
-- uses: extract_cells
SELECT column_name, as_delivered(cell) AS key_value, count(*) AS estimated_rows
FROM extract_cells
WHERE table_name = 'observations' AND column_name IN ('patient', 'encounter', 'code')
  AND key_value IS NOT NULL
GROUP BY 1, 2 HAVING count(*) * 100 >= (SELECT count(*) FROM observations)
