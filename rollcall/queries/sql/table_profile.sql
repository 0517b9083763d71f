WITH records AS (
    SELECT 'members' AS table_name, term, to_json(t) AS record FROM members t
    UNION ALL SELECT 'votings', term, to_json(t) FROM votings t
    UNION ALL SELECT 'ballots', term, to_json(t) FROM ballots t
    UNION ALL SELECT 'list_choices', term, to_json(t) FROM list_choices t
), cells AS (
    SELECT table_name, term, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS value FROM records
)
SELECT table_name, term, column_name, count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (regexp_full_match(value, ' *')) AS n_blank
FROM cells
GROUP BY ALL
