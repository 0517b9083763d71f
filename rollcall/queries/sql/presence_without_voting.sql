-- uses: electronic_ballots
SELECT term, mp_id, count(*) AS n_votes_total,
    count(*) FILTER (did_vote) AS n_voted,
    count(*) FILTER (vote = 'ABSENT') AS n_absent,
    count(*) FILTER (vote = 'PRESENT') AS n_present_no_vote,
    count(*) FILTER (NOT did_vote AND coalesce(vote, '') NOT IN ('ABSENT', 'PRESENT')) AS n_other
FROM electronic_ballots
GROUP BY ALL
