-- Everything that each id can reach through shared papers.
-- uses: distinct_patients
WITH RECURSIVE held AS (
    FROM (SELECT id, ssn, drivers, passport FROM distinct_patients WHERE id IS NOT NULL)
        UNPIVOT (paper FOR kind IN (ssn, drivers, passport))
    WHERE paper NOT IN ('NULL', '000-00-0000')
), reach AS (
    SELECT id, id AS other FROM distinct_patients WHERE id IS NOT NULL
    UNION
    SELECT reach.id, b.id
    FROM reach
    JOIN held a ON a.id = reach.other
    JOIN held b ON b.kind = a.kind AND b.paper = a.paper
)
SELECT id AS patient_id, min(other) AS master_id, count(*) AS cluster_size FROM reach GROUP BY id
