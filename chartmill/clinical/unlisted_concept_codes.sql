-- Codes that a concept finds by keyword but does not list.
-- uses: rule_tested_rows
WITH spellings AS (
    SELECT applies_to, code, description, sum(copies) AS n,
           sum(sum(copies)) OVER (PARTITION BY applies_to, code)::BIGINT AS code_rows
    FROM rule_tested_rows WHERE code IS NOT NULL GROUP BY applies_to, code, description
), hits AS (
    SELECT DISTINCT r.concept, s.*
    FROM spellings s
    JOIN concept_rules r ON r.applies_to = s.applies_to AND r.match_kind = 'keyword'
        AND contains(lower(s.description), lower(r.term))
)
SELECT concept, applies_to, code, sum(n)::BIGINT AS hit_rows, code_rows,
       hit_rows / code_rows AS hit_share,
       first(description ORDER BY n DESC, description) AS top_description
FROM hits h
WHERE NOT EXISTS (FROM concept_rules r WHERE r.concept = h.concept AND r.applies_to = h.applies_to
                  AND r.match_kind = 'code' AND r.term = h.code)
GROUP BY concept, applies_to, code, code_rows
