-- Every encounters row with a summary of the observations that name its id.
-- uses: delivered_encounters, delivered_observations
WITH summaries AS (
    SELECT encounter, count(*) AS n, list_sort(list_distinct(list(code))) AS found,
           min(taken) AS first_observed_at, max(taken) AS last_observed_at,
           bool_or(colonoscopy OR mammogram) AS screened
    FROM delivered_observations GROUP BY encounter
)
SELECT id AS encounter_id, patient AS patient_id, encounterclass AS encounter_class,
       coalesce(n, 0) AS observation_count, coalesce(found, []) AS codes,
       first_observed_at, last_observed_at, (screened IS TRUE)::INT AS has_screening
FROM delivered_encounters LEFT JOIN summaries ON encounter = id
