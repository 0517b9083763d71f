-- uses: electronic_ballots
SELECT term, a.mp_id AS mp_a, b.mp_id AS mp_b, count(*) AS n_shared, count(*) FILTER (a.vote = b.vote) AS n_same,
    100 * n_same / n_shared AS similarity_pct
FROM electronic_ballots a JOIN electronic_ballots b USING (term, sitting, vote_id)
WHERE a.did_vote AND b.did_vote AND a.mp_id < b.mp_id
GROUP BY 1, 2, 3
