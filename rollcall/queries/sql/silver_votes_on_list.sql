-- uses: judged_entries
SELECT term, sitting, vote_id, mp_id, entry ->> 'club' AS club_at_vote, try_cast(option AS BIGINT) AS option_number,
    (entry -> 'listVotes') ->> option AS vote_raw,
    if(vote_raw IN ('YES', 'NO', 'ABSTAIN', 'ABSENT'), vote_raw, 'OTHER') AS vote_normalized,
    vote_normalized IN ('YES', 'NO', 'ABSTAIN') AS did_vote
FROM (
    SELECT *, unnest(json_keys(entry, 'listVotes')) AS option
    FROM judged_entries
    WHERE doc_type = 'voting' AND is_latest AND reason IS NULL
)
WHERE regexp_full_match(option, '\d+') AND vote_raw IS NOT NULL
