SELECT table_name, kind, vote AS vote_raw,
    if(vote IN ('YES', 'NO', 'ABSTAIN', 'ABSENT'), vote, 'OTHER') AS vote_normalized,
    vote_normalized IN ('YES', 'NO', 'ABSTAIN') AS did_vote,
    count(*) AS n_rows, count(DISTINCT (term, sitting, vote_id)) AS n_votings
FROM (
    SELECT 'ballots' AS table_name, * FROM ballots
    UNION BY NAME
    SELECT 'list_choices' AS table_name, * FROM list_choices
)
LEFT JOIN (SELECT DISTINCT * FROM votings) USING (term, sitting, vote_id)
GROUP BY table_name, kind, vote
