-- Patient changes with their missing-value tokens as nulls.
SELECT update_id, changed_at, as_delivered(COLUMNS(* EXCLUDE (update_id, changed_at)))
FROM patient_updates
