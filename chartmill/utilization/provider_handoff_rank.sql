-- Twenty steps of PageRank over the handoffs between providers.
-- uses: cleaned_encounters
WITH RECURSIVE visits AS (
    SELECT provider, lag(provider) OVER (PARTITION BY patient ORDER BY began, provider) AS earlier
    FROM cleaned_encounters WHERE patient IS NOT NULL AND provider IS NOT NULL AND began IS NOT NULL
), handoffs AS (FROM visits WHERE provider <> earlier),
providers AS (
    SELECT provider, count(*) OVER () AS n,
           (SELECT count(*) FROM handoffs h WHERE h.provider = p.provider) AS handoffs_in,
           (SELECT count(*) FROM handoffs h WHERE h.earlier = p.provider) AS handoffs_out
    FROM (SELECT DISTINCT provider FROM visits) p
), scores AS (
    SELECT 0 AS step, provider, n, handoffs_in, handoffs_out, 1 / n AS score FROM providers
    UNION ALL
    SELECT step + 1, provider, n, handoffs_in, handoffs_out,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + sum(if(handoffs_out = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT h.provider, sum(s.score / s.handoffs_out) AS received
        FROM handoffs h JOIN scores s ON s.provider = h.earlier GROUP BY h.provider
    ) USING (provider)
    WHERE step < 20
)
SELECT provider AS provider_id, handoffs_in, handoffs_out, score FROM scores WHERE step = 20
