-- Patients as delivered: missing-value tokens are null and nothing else changes.
SELECT *, as_day(birthdate) AS born, as_day(deathdate) AS died
FROM (SELECT as_delivered(COLUMNS(*)) FROM patients)
