-- uses: people
SELECT term, mp_id, first_name_key, last_name_key, birth_date, person_id FROM people
