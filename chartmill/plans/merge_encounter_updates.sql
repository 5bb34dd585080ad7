-- The encounters after every id's latest change.
-- uses: winning_encounter_updates
SELECT * FROM (SELECT as_delivered(COLUMNS(*)) FROM encounters)
ANTI JOIN winning_encounter_updates USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, change_type) FROM winning_encounter_updates
WHERE change_type <> 'delete'
