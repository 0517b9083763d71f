SELECT DISTINCT term, sitting, vote_id, mp_id, m.first_name, m.last_name, b.club AS club_at_vote, b.vote
FROM ballots b LEFT JOIN members m USING (term, mp_id)
