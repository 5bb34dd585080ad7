-- The updates whose stay exceeds its code's mean plus two deviations in the extract.
-- uses: delivered_encounter_updates, measured_stays
SELECT update_id, id AS encounter_id, patient AS patient_id, u.code AS procedure_code,
       reported / 864e8 AS los_days, threshold / 864e8 AS threshold_days
FROM (SELECT DISTINCT *, epoch_us(as_time(stop)) - epoch_us(as_time(start)) AS reported
      FROM delivered_encounter_updates WHERE change_type <> 'delete') u
JOIN (SELECT code, max(mean + 2 * deviation) AS threshold FROM measured_stays GROUP BY code) t
    ON t.code IS NOT DISTINCT FROM u.code
WHERE reported > threshold
