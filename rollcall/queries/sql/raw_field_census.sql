-- uses: delivered_files
WITH objects AS (
    SELECT 'member' AS level, file_path, unnest(doc -> '$[*]') AS object FROM delivered_files WHERE doc_type = 'roster'
    UNION ALL SELECT 'voting', file_path, doc FROM delivered_files WHERE doc_type = 'voting'
    UNION ALL SELECT 'ballot', file_path, unnest(doc -> '$.votes[*]') FROM delivered_files WHERE doc_type = 'voting'
), fields AS (
    SELECT *, unnest(json_keys(object)) AS field_name FROM objects
)
SELECT level, field_name,
    CASE json_type(object -> field_name)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(*) AS n_values, count(DISTINCT file_path) AS n_files, min(file_path) AS example_path
FROM fields
GROUP BY ALL
