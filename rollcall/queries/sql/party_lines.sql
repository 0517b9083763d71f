-- uses: electronic_ballots
SELECT term, sitting, vote_id, club AS club_at_vote,
    count(*) FILTER (vote = 'YES') AS yes_count,
    count(*) FILTER (vote = 'NO') AS no_count,
    count(*) FILTER (vote = 'ABSTAIN') AS abstain_count,
    count(*) FILTER (vote = 'ABSENT') AS absent_count,
    0::BIGINT AS present_count,
    count(*) FILTER (NOT did_vote AND vote IS DISTINCT FROM 'ABSENT') AS other_count,
    count(*) FILTER (did_vote) AS voted_count,
    count(*) AS total_count,
    greatest(yes_count, no_count, abstain_count) AS max_votes,
    round(max_votes / nullif(voted_count, 0) * 100, 2) AS cohesion_voted,
    round(max_votes / total_count * 100, 2) AS cohesion_all,
    (yes_count = max_votes)::INT + (no_count = max_votes)::INT + (abstain_count = max_votes)::INT AS n_max_categories,
    CASE
        WHEN yes_count > greatest(no_count, abstain_count) THEN 'YES'
        WHEN no_count > greatest(yes_count, abstain_count) THEN 'NO'
        WHEN abstain_count > greatest(yes_count, no_count) THEN 'ABSTAIN'
        WHEN voted_count > 0 THEN 'TIE'
    END AS party_line_simple,
    CASE WHEN cohesion_voted > 70 THEN party_line_simple END AS party_line_strict
FROM electronic_ballots
GROUP BY term, sitting, vote_id, club
