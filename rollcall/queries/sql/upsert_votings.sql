-- uses: silver_voting_meta
WITH stored AS (
    SELECT DISTINCT term, sitting, vote_id, sitting_day, vote_date AS date, title, topic, description, kind,
        majority_type, majority_vote, yes_votes AS yes, no_votes AS no, abstain_votes AS abstain, not_participating,
        present, total_voted
    FROM votings
), changed AS (
    SELECT * FROM silver_voting_meta EXCEPT SELECT * FROM stored
)
SELECT *, 'unchanged' AS change FROM stored ANTI JOIN changed USING (term, sitting, vote_id)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored USING (term, sitting, vote_id)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (term, sitting, vote_id)
