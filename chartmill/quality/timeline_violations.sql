-- Events before birth, after death or after 2025-08-06.
-- uses: cleaned_patients, cleaned_encounters, cleaned_observations
WITH judged AS (
    SELECT patient, table_name, moment, unnest(['before_birth', 'after_death', 'future']) AS rule,
           unnest([moment::DATE < birth, moment::DATE > death, moment::DATE > DATE '2025-08-06'])
               AS broken
    FROM (SELECT 'encounters' AS table_name, patient, began AS moment FROM cleaned_encounters
          UNION ALL SELECT 'observations', patient, taken FROM cleaned_observations)
    JOIN (SELECT id, min(born) AS birth, max(died) AS death FROM cleaned_patients GROUP BY id)
        ON id = patient
)
SELECT patient AS patient_id, table_name, rule, count(*) AS event_count,
       min(moment) AS first_event, max(moment) AS last_event
FROM judged WHERE broken GROUP BY ALL
