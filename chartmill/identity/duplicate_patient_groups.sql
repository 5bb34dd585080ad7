-- Everything that each id can reach through pairs of likely duplicates.
-- uses: cleaned_patients, duplicate_patient_pairs
WITH RECURSIVE links AS (
    SELECT patient_id_a AS a, patient_id_b AS b FROM duplicate_patient_pairs
    UNION ALL
    SELECT patient_id_b, patient_id_a FROM duplicate_patient_pairs
), reach AS (
    SELECT id, id AS other FROM cleaned_patients WHERE id IS NOT NULL
    UNION
    SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other
)
SELECT id AS patient_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
