-- uses: party_lines
SELECT term, club_at_vote AS club, count(party_line_simple) AS n_votings,
    count(*) FILTER (sign(yes_count) + sign(no_count) + sign(abstain_count) = 1) AS n_unanimous,
    count(party_line_strict) AS n_strict, count(*) FILTER (party_line_simple = 'TIE') AS n_tied,
    avg(100 * max_votes / nullif(voted_count, 0)) AS mean_cohesion,
    avg(abs(yes_count - no_count) / nullif(yes_count + no_count, 0)) AS mean_rice
FROM party_lines
WHERE club_at_vote IS NOT NULL
GROUP BY ALL
