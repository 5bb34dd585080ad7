-- The score from 365 days before each encounter to strictly before it.
-- uses: cleaned_encounters
SELECT e.id AS encounter_id, e.patient AS patient_id, e.began AS start_timestamp, earlier.*,
       2 * chronic_count + 3 * acute_count AS risk_score
FROM cleaned_encounters e, LATERAL (
    SELECT count(*) FILTER (x.chronic) AS chronic_count, count(*) FILTER (x.acute) AS acute_count
    FROM cleaned_encounters x
    WHERE x.patient = e.patient AND x.began < e.began AND x.began >= e.began - INTERVAL 365 DAY
) earlier
WHERE e.patient IS NOT NULL AND e.began IS NOT NULL
