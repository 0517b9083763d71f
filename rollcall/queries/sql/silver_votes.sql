-- uses: judged_entries
SELECT term, sitting, vote_id, mp_id, entry ->> 'club' AS club_at_vote, entry ->> 'vote' AS vote_raw,
    if(vote_raw IN ('YES', 'NO', 'ABSTAIN', 'ABSENT'), vote_raw, 'OTHER') AS vote_normalized,
    vote_normalized IN ('YES', 'NO', 'ABSTAIN') AS did_vote
FROM judged_entries
WHERE doc_type = 'voting' AND is_latest AND reason IS NULL
