-- uses: replace_ballots
SELECT term, sitting, vote_id, mp_id,
    CASE WHEN o.mp_id IS NULL THEN 'added' WHEN n.mp_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.club AS old_club, o.vote AS old_vote, n.club AS new_club, n.vote AS new_vote
FROM (SELECT DISTINCT * FROM ballots) o
FULL JOIN (SELECT * FROM replace_ballots SEMI JOIN ballots USING (term, sitting, vote_id)) n
    USING (term, sitting, vote_id, mp_id)
WHERE change <> 'changed' OR o.club IS DISTINCT FROM n.club OR o.vote IS DISTINCT FROM n.vote
