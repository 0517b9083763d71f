-- uses: judged_files, judged_entries
SELECT doc_type, file_path, NULL::INT AS entry_index, reason FROM judged_files WHERE reason IS NOT NULL
UNION ALL
SELECT doc_type, file_path, entry_index::INT, coalesce(reason, 'bad_option')
FROM judged_entries
WHERE is_latest AND (
    reason IS NOT NULL
    OR doc_type = 'voting'
        AND len(list_filter(json_keys(entry, 'listVotes'), lambda name: NOT regexp_full_match(name, '\d+'))) > 0
)
