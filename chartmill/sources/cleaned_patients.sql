-- The distinct patients with their days read.
-- uses: distinct_patients
SELECT *, as_day(birthdate) AS born, as_day(deathdate) AS died FROM distinct_patients
