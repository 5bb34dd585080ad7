-- Every patient against every screening that the site defines, on 2025-08-06.
-- uses: distinct_patients, cleaned_observations
WITH screenings AS (
    SELECT concept, max(lookback_years) AS years FROM concept_rules
    WHERE applies_to = 'observations' AND lookback_years BETWEEN 1 AND 100 GROUP BY concept
), due AS (
    SELECT id AS patient, unnest((SELECT list(s) FROM screenings s), recursive := true)
    FROM (SELECT DISTINCT id FROM distinct_patients WHERE id IS NOT NULL)
), done AS (
    SELECT patient, concept, max(taken)::DATE AS last_done
    FROM cleaned_observations JOIN concept_rules ON applies_to = 'observations' AND CASE match_kind
        WHEN 'code' THEN code = term
        WHEN 'keyword' THEN contains(lower(description), lower(term)) END
    GROUP BY ALL
)
SELECT patient AS patient_id, concept, last_done,
       (last_done >= DATE '2025-08-06' - to_years(years) IS NOT TRUE)::INT AS gap_flag
FROM due LEFT JOIN done USING (patient, concept)
