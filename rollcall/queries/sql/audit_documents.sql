-- uses: delivered_files
SELECT file_path,
    CASE
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc) = 'OBJECT' THEN if(list_contains(json_keys(doc), 'votes'), 'processed', 'no_votes_key')
        WHEN json_type(doc) = 'ARRAY' AND NOT list_contains(doc ->> '$[*]', 'votes') THEN 'no_votes_key'
        WHEN json_type(doc) = 'VARCHAR' AND NOT contains(doc ->> '$', 'votes') THEN 'no_votes_key'
        ELSE 'error'
    END AS status
FROM delivered_files
WHERE doc_type = 'voting'
