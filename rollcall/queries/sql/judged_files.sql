-- uses: delivered_files
-- Every delivered file with its key and, if it is rejected, the reason. A key is an integer or quoted digits.
WITH keyed AS (
    SELECT *,
        list_transform(['term', 'sitting', 'votingNumber'], lambda field:
            CASE WHEN regexp_full_match(json_extract(doc, field), '-?\d+|"\d+"')
                THEN try_cast(json_extract_string(doc, field) AS BIGINT) END
        ) AS voting_key,
        if(doc_type = 'voting', voting_key,
            [try_cast(regexp_extract(file_path, '(^|/)term(\d+)_mps\.json$', 2) AS BIGINT)]) AS key
    FROM delivered_files
)
SELECT doc_type, file_path, doc, key[1] AS term, key[2] AS sitting, key[3] AS vote_id,
    CASE
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc) <> if(doc_type = 'roster', 'ARRAY', 'OBJECT') THEN 'wrong_root'
        WHEN list_count(key) < len(key) THEN 'bad_key'
        WHEN row_number() OVER (PARTITION BY json_type(doc), key ORDER BY landed_at DESC, file_path DESC) > 1
            THEN 'superseded'
    END AS reason
FROM keyed
