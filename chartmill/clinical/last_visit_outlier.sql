-- Each patient's latest positive stay.
-- uses: measured_stays
SELECT patient AS patient_id, id AS encounter_id, code AS procedure_code, began AS start_timestamp,
       micros / 864e8 AS los_days, (mean + 2 * deviation) / 864e8 AS threshold_days,
       is_long AS is_los_outlier_last_visit
FROM measured_stays WHERE patient IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient
    ORDER BY began DESC, id DESC NULLS LAST, is_long DESC, ended DESC, code DESC NULLS LAST) = 1
