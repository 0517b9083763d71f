-- uses: mp_vs_all_parties
WITH taken AS (
    SELECT * FROM mp_vs_all_parties WHERE person_id IS NOT NULL AND evaluated_club IS NOT NULL AND n_compared >= 10
)
SELECT t.person_id, t.term, t.club_at_vote, t.evaluated_club AS closest_club, t.agreement_pct AS closest_pct,
    own.agreement_pct AS own_pct, closest_pct > own_pct AS closer_to_other
FROM taken t
LEFT JOIN taken own ON own.person_id = t.person_id AND own.term = t.term
    AND own.club_at_vote = t.club_at_vote AND own.evaluated_club = t.club_at_vote
WHERE t.evaluated_club IS DISTINCT FROM t.club_at_vote
QUALIFY row_number() OVER (
    PARTITION BY t.person_id, t.term, t.club_at_vote ORDER BY t.agreement_pct DESC, t.n_compared DESC, t.evaluated_club
) = 1
