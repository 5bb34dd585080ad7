-- A stay opens an episode unless an earlier one reaches its start; others join the last opening.
-- uses: cleaned_encounters
WITH stays AS (FROM cleaned_encounters WHERE micros > 0 AND patient IS NOT NULL),
openings AS (
    SELECT DISTINCT patient, began AS opened FROM stays s
    WHERE NOT EXISTS (FROM stays x
                      WHERE x.patient = s.patient AND x.began < s.began AND x.ended >= s.began)
)
SELECT s.patient AS patient_id, opened AS episode_start, max(ended) AS episode_stop,
       (epoch_us(max(ended)) - epoch_us(opened)) / 864e8 AS episode_days, count(*) AS stay_count,
       sum(as_amount(total_claim_cost)) AS claim_total
FROM stays s ASOF JOIN openings o ON s.patient = o.patient AND s.began >= o.opened
GROUP BY s.patient, opened
