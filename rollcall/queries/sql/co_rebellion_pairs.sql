-- uses: loyalty_facts
WITH rebellions AS (
    SELECT term, sitting, vote_id, club_at_vote AS club, mp_id,
        count(*) OVER (PARTITION BY term, club_at_vote, mp_id) AS n
    FROM loyalty_facts
    WHERE NOT agrees_strict_voted
)
SELECT term, club, a.mp_id AS mp_a, b.mp_id AS mp_b, count(*) AS n_together, a.n AS n_a, b.n AS n_b,
    n_together / (a.n + b.n - n_together) AS jaccard
FROM rebellions a JOIN rebellions b USING (term, sitting, vote_id, club)
WHERE a.mp_id < b.mp_id
GROUP BY term, club, a.mp_id, b.mp_id, a.n, b.n
HAVING n_together >= 2
