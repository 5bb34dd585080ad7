-- Each changed encounter's current version.
-- uses: winning_encounter_updates
SELECT * EXCLUDE (change_type) FROM winning_encounter_updates WHERE change_type <> 'delete'
