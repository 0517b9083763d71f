-- uses: electronic_ballots, party_lines
WITH colleagues AS (
    SELECT b.term, b.mp_id, b.vote,
        yes_count - (vote = 'YES')::INT AS y, no_count - (vote = 'NO')::INT AS n,
        abstain_count - (vote = 'ABSTAIN')::INT AS a,
        CASE WHEN y > n AND y > a THEN 'YES' WHEN n > y AND n > a THEN 'NO'
            WHEN a > y AND a > n THEN 'ABSTAIN' END AS line
    FROM electronic_ballots b
    LEFT JOIN party_lines l
        ON l.term = b.term AND l.sitting = b.sitting AND l.vote_id = b.vote_id AND l.club_at_vote = b.club
    WHERE b.did_vote
)
SELECT term, mp_id, count(*) AS n_voted, count(line) AS n_compared, count(*) FILTER (vote = line) AS n_agree,
    100 * n_agree / nullif(n_compared, 0) AS loyalty_pct
FROM colleagues
GROUP BY term, mp_id
