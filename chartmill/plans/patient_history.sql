-- The spells in which each patient's address and marital status stayed the same.
-- uses: delivered_patient_updates
WITH standing AS (
    SELECT *, [marital, address, city, state, zip] AS details FROM delivered_patient_updates
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
), changed AS (
    FROM standing
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY changed_at)
)
SELECT id AS patient_id, (row_number() OVER in_order)::INT AS version_no,
       marital, address, city, state, zip,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM changed WINDOW in_order AS (PARTITION BY id ORDER BY changed_at)
