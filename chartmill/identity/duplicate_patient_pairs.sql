-- All pairs of ids with one birth day and names at most two edits apart.
-- uses: cleaned_patients
WITH people AS (
    SELECT DISTINCT id, born, string_split(lower(first || ' ' || last), '') AS letters
    FROM cleaned_patients
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, a.letters AS x, b.letters AS y,
           list_sort(list_distinct(x || y)) AS alphabet
    FROM people a JOIN people b ON a.born = b.born AND a.id < b.id
    WHERE abs(len(a.letters) - len(b.letters)) <= 2
), measured AS (
    -- DuckDB counts edits in bytes, so each code point is first given a one-byte stand-in.
    SELECT id_a, id_b, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN y], '')) AS edits
    FROM pairs
)
SELECT id_a AS patient_id_a, id_b AS patient_id_b, min(edits)::INT AS name_distance
FROM measured WHERE edits <= 2 GROUP BY ALL
