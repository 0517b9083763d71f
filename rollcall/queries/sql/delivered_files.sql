-- Every delivered file; doc is null unless its text is valid JSON.
SELECT *, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS doc
FROM (SELECT 'roster' AS doc_type, * FROM roster_files UNION ALL SELECT 'voting', * FROM voting_files)
