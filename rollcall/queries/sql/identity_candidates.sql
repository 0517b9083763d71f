-- uses: people
WITH compact AS (
    SELECT *, nullif(replace(first_name_key, ' ', ''), '') AS given_name,
        nullif(replace(last_name_key, ' ', ''), '') AS surname
    FROM people
)
SELECT a.person_id AS person_a, b.person_id AS person_b, min(levenshtein(a.surname, b.surname))::INT AS surname_distance
FROM compact a JOIN compact b USING (birth_date, given_name)
WHERE a.term <> b.term AND a.person_id < b.person_id AND a.surname IS NOT NULL AND b.surname IS NOT NULL
    AND (levenshtein(a.surname, b.surname) <= 2 OR a.birth_location = b.birth_location)
GROUP BY ALL
