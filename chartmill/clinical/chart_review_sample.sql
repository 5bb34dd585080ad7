-- The 30 eligible ids of each state with the smallest SHA-256.
-- uses: cleaned_patients
WITH eligible AS (
    SELECT id, min(state) AS state FROM cleaned_patients
    WHERE id IS NOT NULL AND born <= DATE '1960-08-06' AND died IS NULL GROUP BY id
)
SELECT id AS patient_id, state,
       row_number() OVER (PARTITION BY state ORDER BY sha256('review:' || id))::INT AS draw_no,
       count(*) OVER (PARTITION BY state) AS eligible_count,
       eligible_count / least(eligible_count, 30) AS sample_weight
FROM eligible QUALIFY draw_no <= 30
