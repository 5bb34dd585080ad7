-- Every positive stay with its procedure's baseline in days.
-- uses: measured_stays
SELECT id AS encounter_id, patient AS patient_id, code AS procedure_code, began AS start_timestamp,
       micros / 864e8 AS los_days, mean / 864e8 AS avg_los_for_procedure,
       deviation / 864e8 AS stddev_los_for_procedure, is_long AS is_long_outlier
FROM measured_stays
