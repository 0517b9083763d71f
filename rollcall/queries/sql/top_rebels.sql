-- uses: loyalty_facts
SELECT term, club,
    (row_number() OVER (PARTITION BY term, club ORDER BY n_against DESC, n_compared, mp_id))::INT AS position,
    mp_id, first_name, last_name, n_compared, n_against
FROM (
    SELECT term, club_at_vote AS club, mp_id, first_name, last_name, count(agrees_strict_voted) AS n_compared,
        count(*) FILTER (NOT agrees_strict_voted) AS n_against
    FROM loyalty_facts
    GROUP BY ALL
)
WHERE n_against > 0
QUALIFY position <= 3
