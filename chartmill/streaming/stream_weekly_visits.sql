-- Visits per organization and week, from Monday.
-- uses: delivered_encounters
SELECT date_trunc('week', began)::DATE AS week_start, organization AS organization_id,
       count(*) AS visits,
       count(*) FILTER (lower(encounterclass) = 'inpatient') AS inpatient_visits,
       count(*) FILTER (acute) AS acute_visits
FROM delivered_encounters WHERE began IS NOT NULL GROUP BY ALL
