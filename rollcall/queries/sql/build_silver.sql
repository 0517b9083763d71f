-- uses: silver_mps, silver_voting_meta, silver_votes, silver_votes_on_list
SELECT 'mps' AS table_name, term, count(*) AS n_rows, NULL::BIGINT AS n_votings, count(DISTINCT mp_id) AS n_members
FROM silver_mps GROUP BY term
UNION ALL
SELECT 'voting_meta', term, count(*), count(DISTINCT (sitting, vote_id)), NULL FROM silver_voting_meta GROUP BY term
UNION ALL
SELECT 'votes', term, count(*), count(DISTINCT (sitting, vote_id)), count(DISTINCT mp_id)
FROM silver_votes GROUP BY term
UNION ALL
SELECT 'votes_on_list', term, count(*), count(DISTINCT (sitting, vote_id)), count(DISTINCT mp_id)
FROM silver_votes_on_list GROUP BY term
