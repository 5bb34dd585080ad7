-- The scores that differ between a full computation before and one after the changes.
-- uses: delivered_encounters, merge_encounter_updates
WITH points AS (
    SELECT patient, is_new,
           2 * ((reasoncode IN ('I10', 'E11')
                 OR regexp_matches(lower(reasondescription), 'hypertensi|diabet')) IS TRUE)::INT
           + 3 * ((reasoncode IN ('J18', 'A41')
                   OR regexp_matches(lower(reasondescription), 'pneumoni|sepsis')) IS TRUE)::INT
                       AS earned
    FROM (SELECT *, false AS is_new FROM delivered_encounters
          UNION ALL BY NAME SELECT *, true AS is_new FROM merge_encounter_updates)
)
SELECT patient AS patient_id, (sum(earned) FILTER (NOT is_new))::BIGINT AS old_score,
       (sum(earned) FILTER (is_new))::BIGINT AS new_score
FROM points WHERE patient IS NOT NULL GROUP BY patient HAVING old_score IS DISTINCT FROM new_score
