-- uses: dated_votings
SELECT term, vote_day, count(*) AS n_votings, count(*) FILTER (kind = 'ELECTRONIC') AS n_electronic,
    count(*) FILTER (yes_votes >= majority_vote) AS n_passed,
    count(*) FILTER (fetched_at::DATE - vote_day > 2) AS n_late
FROM dated_votings
GROUP BY ALL
