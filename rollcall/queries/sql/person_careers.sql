-- uses: people, loyalty_facts
SELECT p.person_id, count(DISTINCT term) AS n_terms, min(term) AS first_term, max(term) AS last_term,
    count(did_vote) AS n_ballots, count(*) FILTER (did_vote) AS n_voted, count(DISTINCT club_at_vote) AS n_clubs,
    100 * avg(agrees_strict_voted::INT) AS loyalty_pct
FROM people p LEFT JOIN loyalty_facts USING (term, mp_id)
GROUP BY ALL
