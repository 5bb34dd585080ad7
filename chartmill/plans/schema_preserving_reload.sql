-- The patient updates under the columns of patients.
(FROM patients LIMIT 0)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, contact_channel) FROM patient_updates
