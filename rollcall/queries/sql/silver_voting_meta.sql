-- uses: judged_files
SELECT term, sitting, vote_id, counts[1] AS sitting_day, doc ->> 'date' AS date, doc ->> 'title' AS title,
    doc ->> 'topic' AS topic, doc ->> 'description' AS description, doc ->> 'kind' AS kind,
    doc ->> 'majorityType' AS majority_type, counts[2] AS majority_vote, counts[3] AS yes, counts[4] AS no,
    counts[5] AS abstain, counts[6] AS not_participating, counts[7] AS present, counts[8] AS total_voted
FROM (
    SELECT *,
        list_transform(
            ['sittingDay', 'majorityVotes', 'yes', 'no', 'abstain', 'notParticipating', 'present', 'totalVoted'],
            lambda field: CASE WHEN json_type(doc, field) LIKE '%BIGINT' THEN json_extract(doc, field)::BIGINT END
        ) AS counts
    FROM judged_files
    WHERE doc_type = 'voting' AND reason IS NULL
)
