-- uses: electronic_ballots, party_lines
WITH clubs AS (
    SELECT term, club, count(DISTINCT mp_id) AS n_members, count(*) AS n_ballots,
        (
            SELECT 100 * sum(max_votes) / nullif(sum(voted_count), 0)
            FROM party_lines l
            WHERE l.term = b.term AND l.club_at_vote = b.club
        ) AS cohesion_pct
    FROM electronic_ballots b
    WHERE club IS NOT NULL
    GROUP BY term, club
)
SELECT term, count(DISTINCT (sitting, vote_id)) AS n_votings, count(DISTINCT mp_id) AS n_members,
    100 * avg(did_vote::INT) AS turnout_pct,
    coalesce((
        SELECT list(struct_pack(club, n_members, n_ballots, cohesion_pct) ORDER BY n_ballots DESC, club)
        FROM clubs c
        WHERE c.term = b.term
    ), []) AS clubs
FROM electronic_ballots b
GROUP BY term
