-- Precision and recall of the score on admission, at every threshold.
-- uses: followed_admissions, cleaned_encounters
WITH scored AS (
    SELECT readmitted, (SELECT 2 * count(*) FILTER (e.chronic) + 3 * count(*) FILTER (e.acute)
                        FROM cleaned_encounters e
                        WHERE e.patient = a.patient AND e.began <= a.began) AS score
    FROM followed_admissions a
), levels AS (
    SELECT score, count(*) AS n, sum(readmitted)::BIGINT AS back FROM scored GROUP BY score
)
SELECT score AS risk_score, n AS admissions, back AS readmissions,
       sum(back) OVER at_least / sum(n) OVER at_least AS hit_rate,
       sum(back) OVER at_least / nullif(sum(back) OVER (), 0) AS recall
FROM levels WINDOW at_least AS (ORDER BY score DESC)
