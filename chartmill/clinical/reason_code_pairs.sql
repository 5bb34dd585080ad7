-- Pairs of diagnoses that at least five patients both have.
-- uses: cleaned_encounters
WITH has AS (
    SELECT *, count(*) OVER (PARTITION BY reasoncode) AS patients
    FROM (SELECT DISTINCT patient, reasoncode FROM cleaned_encounters
          WHERE patient IS NOT NULL AND reasoncode IS NOT NULL)
)
SELECT a.reasoncode AS code_a, b.reasoncode AS code_b, a.patients AS patients_a,
       b.patients AS patients_b, count(*) AS patients_both,
       count(*) * (SELECT count(DISTINCT patient) FROM has) / (a.patients * b.patients) AS lift
FROM has a JOIN has b ON a.patient = b.patient AND a.reasoncode < b.reasoncode
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5
