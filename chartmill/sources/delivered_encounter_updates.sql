-- Encounter changes with their missing-value tokens as nulls.
SELECT as_delivered(COLUMNS(* EXCLUDE (update_id, changed_at, change_type))),
       update_id, changed_at, change_type
FROM encounter_updates
