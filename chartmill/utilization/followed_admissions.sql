-- The positive inpatient stays, each with the patient's next admission after its discharge.
-- uses: cleaned_encounters
WITH admitted AS (
    FROM cleaned_encounters
    WHERE micros > 0 AND patient IS NOT NULL AND lower(encounterclass) = 'inpatient'
)
SELECT *, (next_start <= ended + INTERVAL 720 HOUR IS TRUE)::INT AS readmitted
FROM (
    SELECT *, (SELECT min(n.began) FROM admitted n
               WHERE n.patient = a.patient AND n.began > a.ended) AS next_start
    FROM admitted a
)
