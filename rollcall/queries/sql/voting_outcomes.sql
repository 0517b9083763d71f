SELECT term, sitting, count(*) AS n_votings, count(margin) AS n_decided,
    count(*) FILTER (yes_votes >= majority_vote) AS n_passed, count(*) FILTER (margin <= 3) AS n_close,
    first(vote_id ORDER BY margin, vote_id) FILTER (margin IS NOT NULL) AS closest_vote_id,
    min(margin) AS closest_margin
FROM (
    SELECT DISTINCT *,
        if(yes_votes >= majority_vote, yes_votes - majority_vote + 1, majority_vote - yes_votes) AS margin
    FROM votings
)
GROUP BY ALL
