SELECT DISTINCT *, coalesce(vote IN ('YES', 'NO', 'ABSTAIN'), false) AS did_vote
FROM ballots SEMI JOIN (SELECT * FROM votings WHERE kind = 'ELECTRONIC') USING (term, sitting, vote_id)
