-- uses: expected_documents, delivered_files
WITH outcomes AS (
    SELECT doc_type, term, sitting,
        CASE
            WHEN file_path IN (SELECT file_path FROM landed_files) THEN 'skipped'
            WHEN json_text IS NULL THEN 'unanswered'
            WHEN doc IS NULL THEN 'invalid'
            ELSE 'fetched'
        END AS outcome,
        len(if(doc_type = 'roster', json_extract(doc, '$[*]'), json_extract(doc, '$.votes[*]'))) AS n_entries
    FROM expected_documents LEFT JOIN delivered_files USING (doc_type, file_path)
    UNION ALL
    SELECT 'voting', term, sitting, NULL, NULL FROM listed_sittings
)
SELECT doc_type, term, sitting, count(outcome) AS n_listed,
    count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'unanswered') AS n_unanswered,
    count(*) FILTER (outcome = 'invalid') AS n_invalid,
    count(*) FILTER (outcome = 'fetched') AS n_fetched,
    coalesce(sum(n_entries) FILTER (outcome = 'fetched'), 0)::BIGINT AS n_entries
FROM outcomes
GROUP BY ALL
