-- Each concept's weight, once per encounter that meets any of its rules.
-- uses: distinct_encounters
WITH weighted AS (
    SELECT *, coalesce(max(weight) OVER (PARTITION BY concept), 0) AS points
    FROM concept_rules WHERE applies_to = 'encounters'
), matched AS (
    SELECT DISTINCT e AS visit, e.patient, concept, points
    FROM distinct_encounters e
    LEFT JOIN weighted ON CASE match_kind
        WHEN 'code' THEN reasoncode = term
        WHEN 'keyword' THEN contains(lower(reasondescription), lower(term)) END
    WHERE e.patient IS NOT NULL
)
SELECT patient AS patient_id, coalesce(sum(points), 0)::BIGINT AS risk_score,
       count(DISTINCT visit) FILTER (concept IS NOT NULL) AS matched_encounters,
       list_sort(list_distinct(list(concept))) AS concepts
FROM matched GROUP BY patient
