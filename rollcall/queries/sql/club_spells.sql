-- uses: numbered_ballots
SELECT term, mp_id, (row_number() OVER history)::INT AS spell_no, club,
    arg_min(sitting, n) AS from_sitting, arg_min(vote_id, n) AS from_vote_id,
    arg_max(sitting, n) AS to_sitting, arg_max(vote_id, n) AS to_vote_id,
    count(*) AS n_ballots, lead(mp_id) OVER history IS NULL AS is_last
FROM (SELECT *, n - row_number() OVER (PARTITION BY term, mp_id, club ORDER BY n) AS run FROM numbered_ballots)
GROUP BY term, mp_id, club, run
WINDOW history AS (PARTITION BY term, mp_id ORDER BY min(n))
