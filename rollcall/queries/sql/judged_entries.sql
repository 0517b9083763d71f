-- uses: judged_files
-- Every member or ballot in a usable file and, if it is rejected, the reason.
WITH arrays AS (
    SELECT *, if(doc_type = 'roster', json_extract(doc, '$[*]'), json_extract(doc, '$.votes[*]')) AS elements
    FROM judged_files
    WHERE reason IS NULL OR reason = 'superseded'
), entries AS (
    SELECT doc_type, file_path, term, sitting, vote_id, doc ->> 'kind' AS kind, reason IS NULL AS is_latest,
        unnest(elements) AS entry, generate_subscripts(elements, 1) - 1 AS entry_index
    FROM arrays
), identified AS (
    SELECT *, if(doc_type = 'roster', json_extract(entry, 'id'), json_extract(entry, 'MP')) AS id,
        CASE WHEN regexp_full_match(id, '-?\d+|"\d+"') THEN try_cast(id ->> '$' AS BIGINT) END AS mp_id
    FROM entries
)
SELECT *,
    CASE
        WHEN mp_id IS NULL THEN 'bad_member_id'
        WHEN row_number() OVER (PARTITION BY doc_type, file_path, mp_id ORDER BY entry_index) > 1 THEN 'repeated_member'
    END AS reason
FROM identified
