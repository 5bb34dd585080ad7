-- What each distinct rule matches, and what only it matches within its concept.
-- uses: rule_tested_rows
WITH matched AS (
    SELECT r.*, t.patient, t.copies,
           count(*) OVER (PARTITION BY r.concept, t.applies_to, t.patient, t.code, t.description)
               AS met
    FROM (SELECT DISTINCT concept, applies_to, match_kind, term FROM concept_rules) r
    LEFT JOIN rule_tested_rows t ON t.applies_to = r.applies_to AND CASE match_kind
        WHEN 'code' THEN t.code = term
        WHEN 'keyword' THEN contains(lower(t.description), lower(term)) END
)
SELECT concept, applies_to, match_kind, term, coalesce(sum(copies), 0)::BIGINT AS matched_rows,
       count(DISTINCT patient) AS matched_patients,
       coalesce(sum(copies) FILTER (met = 1), 0)::BIGINT AS sole_rows
FROM matched GROUP BY ALL
