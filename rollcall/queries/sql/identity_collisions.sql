-- uses: people
SELECT term, person_id, count(*) AS n_members, list(mp_id ORDER BY mp_id) AS mp_ids,
    count(DISTINCT birth_location) AS n_birth_locations
FROM people
GROUP BY ALL
HAVING count(*) > 1
