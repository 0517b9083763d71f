WITH choices AS (
    SELECT *, count(DISTINCT mp_id) OVER (PARTITION BY term, sitting, vote_id) AS voters,
        count(*) FILTER (vote = 'YES') OVER (PARTITION BY term, sitting, vote_id, option_number, club) AS club_yes
    FROM (SELECT DISTINCT * FROM list_choices WHERE vote IS NOT NULL)
)
SELECT term, sitting, vote_id, option_number,
    count(*) FILTER (vote = 'YES') AS yes_count, count(*) FILTER (vote = 'NO') AS no_count,
    count(*) FILTER (vote = 'ABSTAIN') AS abstain_count,
    count(*) FILTER (vote NOT IN ('YES', 'NO', 'ABSTAIN')) AS other_count,
    any_value(voters) AS n_voters, 100 * yes_count / n_voters AS support_pct,
    (rank() OVER (PARTITION BY term, sitting, vote_id ORDER BY yes_count DESC))::INT AS place,
    first(club ORDER BY club_yes DESC, club) FILTER (club IS NOT NULL AND vote = 'YES') AS top_club
FROM choices
GROUP BY term, sitting, vote_id, option_number
