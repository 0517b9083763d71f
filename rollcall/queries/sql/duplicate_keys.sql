SELECT table_name, term, sitting, vote_id, mp_id, option_number, count(*) AS n_copies
FROM (
    SELECT 'members' AS table_name, * FROM members
    UNION ALL BY NAME SELECT 'votings' AS table_name, * FROM votings
    UNION ALL BY NAME SELECT 'ballots' AS table_name, * FROM ballots
    UNION ALL BY NAME SELECT 'list_choices' AS table_name, * FROM list_choices
)
GROUP BY ALL
HAVING count(*) > 1
