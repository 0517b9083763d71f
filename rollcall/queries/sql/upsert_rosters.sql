-- uses: people, silver_mps
WITH stored AS (
    SELECT person_id, * EXCLUDE (person_id, term, first_name_key, last_name_key), term FROM people
), changed AS (
    SELECT * FROM silver_mps EXCEPT SELECT * FROM stored
)
SELECT *, 'unchanged' AS change, club AS previous_club FROM stored ANTI JOIN changed USING (term, mp_id)
UNION ALL
SELECT c.*, if(s.mp_id IS NULL, 'inserted', 'updated'), s.club FROM changed c LEFT JOIN stored s USING (term, mp_id)
