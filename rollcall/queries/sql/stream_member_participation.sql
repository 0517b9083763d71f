-- uses: numbered_ballots
SELECT term, mp_id, count(*) AS total_votes, count(nullif(vote, 'ABSENT')) AS attended,
    count(*) FILTER (vote IN ('YES', 'NO', 'ABSTAIN')) AS n_voted,
    last(sitting ORDER BY n) AS last_sitting, last(vote_id ORDER BY n) AS last_vote_id,
    last(club ORDER BY n) AS current_club
FROM numbered_ballots
GROUP BY ALL
