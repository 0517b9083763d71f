-- uses: party_lines, dated_votings
WITH months AS (
    SELECT term, club_at_vote AS club, date_trunc('month', vote_day) AS first_day, count(*) AS n_votings,
        sum(max_votes) AS led, sum(voted_count) AS n_cast
    FROM party_lines JOIN dated_votings USING (term, sitting, vote_id)
    WHERE club_at_vote IS NOT NULL AND voted_count > 0 AND vote_day IS NOT NULL
    GROUP BY ALL
)
SELECT term, club, strftime(m.first_day, '%Y-%m') AS month, m.n_votings, 100 * m.led / m.n_cast AS cohesion,
    100 * sum(e.led) / sum(e.n_cast) AS cohesion_3m,
    cohesion - max(100 * e.led / e.n_cast) FILTER (date_diff('month', e.first_day, m.first_day) = 1) AS cohesion_change
FROM months m JOIN months e USING (term, club)
WHERE date_diff('month', e.first_day, m.first_day) BETWEEN 0 AND 2
GROUP BY term, club, m.first_day, m.n_votings, m.led, m.n_cast
