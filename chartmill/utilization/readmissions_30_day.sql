-- Every admission and whether another followed within 30 days.
-- uses: followed_admissions
SELECT id AS encounter_id, patient AS patient_id, began AS admitted_at, ended AS discharged_at,
       next_start AS next_admitted_at, readmitted
FROM followed_admissions
