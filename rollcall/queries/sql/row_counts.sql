SELECT 'members' AS table_name, count(*) AS n_rows FROM members
UNION ALL SELECT 'votings', count(*) FROM votings
UNION ALL SELECT 'ballots', count(*) FROM ballots
UNION ALL SELECT 'list_choices', count(*) FROM list_choices
