-- The typed observations model.
-- uses: delivered_observations
SELECT taken AS observation_timestamp, patient AS patient_id, encounter AS encounter_id, category,
       code AS observation_code, description AS observation_description,
       value AS observation_value, units
FROM delivered_observations
