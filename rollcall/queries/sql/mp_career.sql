-- uses: loyalty_facts
SELECT person_id, term, mp_id, first_name, last_name, birth_date, voivodeship, education_level, profession,
    number_of_votes, club_end_of_term,
    count(*) AS n_votes_total,
    count(*) FILTER (did_vote) AS n_voted,
    count(*) FILTER (vote_normalized = 'ABSENT') AS n_absent,
    0::BIGINT AS n_present_no_vote,
    round(count_if(agrees_simple_voted) / nullif(count(agrees_simple_voted), 0) * 100, 2) AS loyalty_simple_voted_pct,
    round(count_if(agrees_simple_all) / count(*) * 100, 2) AS loyalty_simple_all_pct,
    round(count_if(agrees_strict_voted) / nullif(count(agrees_strict_voted), 0) * 100, 2) AS loyalty_strict_voted_pct,
    round(count_if(agrees_strict_all) / count(*) * 100, 2) AS loyalty_strict_all_pct
FROM loyalty_facts
GROUP BY ALL
