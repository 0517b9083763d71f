-- uses: judged_files, silver_votes
SELECT DISTINCT *, 'archive' AS origin
FROM ballots ANTI JOIN (
    SELECT * FROM judged_files WHERE doc_type = 'voting' AND reason IS NULL AND json_type(doc, 'votes') = 'ARRAY'
) USING (term, sitting, vote_id)
UNION ALL
SELECT term, sitting, vote_id, mp_id, club_at_vote, vote_raw, 'delivery' FROM silver_votes
