-- The code and description that a site's rules test on each delivered row.
-- uses: delivered_encounters, delivered_observations
SELECT applies_to, patient, code, description, count(*) AS copies
FROM (
    SELECT 'encounters' AS applies_to, patient, reasoncode AS code, reasondescription AS description
    FROM delivered_encounters
    UNION ALL
    SELECT 'observations', patient, code, description FROM delivered_observations
) GROUP BY ALL
