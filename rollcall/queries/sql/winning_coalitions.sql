-- uses: party_lines
WITH sides AS (
    SELECT *, sum(yes_count - no_count) OVER (PARTITION BY term, sitting, vote_id) AS balance FROM party_lines
), coalitions AS (
    SELECT term,
        coalesce(list(club_at_vote ORDER BY club_at_vote)
            FILTER (club_at_vote IS NOT NULL AND party_line_simple = if(balance > 0, 'YES', 'NO')), []) AS clubs
    FROM sides
    WHERE balance <> 0
    GROUP BY term, sitting, vote_id
)
SELECT term, clubs, count(*) AS n_votings, 100 * n_votings / sum(n_votings) OVER (PARTITION BY term) AS share_pct
FROM coalitions
GROUP BY term, clubs
