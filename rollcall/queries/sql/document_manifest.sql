-- uses: expected_documents
SELECT file_path, doc_type, term, sitting, vote_id,
    CASE
        WHEN l.file_path IS NULL THEN 'missing'
        WHEN e.file_path IS NULL THEN 'unexpected'
        WHEN size_bytes = 0 THEN 'empty'
        ELSE 'landed'
    END AS status,
    size_bytes
FROM expected_documents e FULL JOIN landed_files l USING (file_path)
