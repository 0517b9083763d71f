SELECT term, sitting,
    lag(vote_id, 1, 0) OVER (PARTITION BY term, sitting ORDER BY vote_id) + 1 AS gap_start,
    vote_id - 1 AS gap_end,
    gap_end - gap_start + 1 AS n_missing
FROM votings
WHERE vote_id > 0
QUALIFY n_missing > 0
