-- The patients after every id's latest change.
-- uses: delivered_patient_updates
WITH stored AS (SELECT as_delivered(COLUMNS(*)) FROM patients),
winners AS (
    SELECT * EXCLUDE (update_id, changed_at) FROM delivered_patient_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM stored ANTI JOIN winners USING (id)
UNION ALL BY NAME
SELECT winners.*, stored.* EXCLUDE (id, birthdate, deathdate, first, last, marital, race, gender,
                                    address, city, state, zip)
FROM winners LEFT JOIN stored ON stored.id = winners.id
