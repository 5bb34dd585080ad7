-- Every observation with each admission that it names and falls within.
-- uses: delivered_encounters, delivered_observations
SELECT e.id AS encounter_id, e.patient AS patient_id, e.organization AS organization_id,
       o.taken AS observed_at, o.code, o.value,
       (epoch_us(o.taken) - epoch_us(e.began)) / 36e8 AS hours_since_admission
FROM delivered_encounters e
JOIN delivered_observations o ON o.encounter = e.id AND o.patient = e.patient
WHERE lower(e.encounterclass) = 'inpatient' AND e.micros > 0 AND o.taken BETWEEN e.began AND e.ended
