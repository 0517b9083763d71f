WITH differences AS (
    SELECT term, sitting, vote_id, count(mp_id) AS n_ballots,
        any_value(yes_votes) - count(*) FILTER (vote = 'YES') AS yes_diff,
        any_value(no_votes) - count(*) FILTER (vote = 'NO') AS no_diff,
        any_value(abstain_votes) - count(*) FILTER (vote = 'ABSTAIN') AS abstain_diff,
        any_value(not_participating) - count(*) FILTER (vote = 'ABSENT') AS absent_diff,
        any_value(present) - count(*) FILTER (vote = 'PRESENT') AS present_diff,
        any_value(total_voted) - count(*) FILTER (vote IN ('YES', 'NO', 'ABSTAIN')) AS voted_diff
    FROM (SELECT DISTINCT * FROM votings WHERE kind = 'ELECTRONIC')
    LEFT JOIN (SELECT DISTINCT * FROM ballots) USING (term, sitting, vote_id)
    GROUP BY ALL
)
SELECT *,
    if(n_ballots = 0, 'no_ballots',
        CASE yes_diff = 0 AND no_diff = 0 AND abstain_diff = 0
                AND absent_diff = 0 AND present_diff = 0 AND voted_diff = 0
            WHEN true THEN 'ok' WHEN false THEN 'mismatch' ELSE 'incomplete'
        END) AS status
FROM differences
