-- The admissions present at each midnight.
-- uses: followed_admissions
SELECT organization AS organization_id, midnight::DATE AS census_day, count(*) AS stays_present,
       count(DISTINCT patient) AS patients_present
FROM (SELECT *, unnest(generate_series(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight
      FROM followed_admissions)
WHERE began <= midnight AND midnight < ended GROUP BY ALL
