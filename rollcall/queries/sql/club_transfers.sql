-- uses: numbered_ballots
SELECT a.term, a.club AS from_club, b.club AS to_club, count(*) AS n_moves, count(DISTINCT a.mp_id) AS n_members,
    min(b.sitting) AS first_sitting, max(b.sitting) AS last_sitting
FROM numbered_ballots a JOIN numbered_ballots b ON a.term = b.term AND a.mp_id = b.mp_id AND a.n + 1 = b.n
WHERE a.club IS DISTINCT FROM b.club
GROUP BY ALL
