-- uses: electronic_ballots
SELECT term, sitting, vote_id, club, count(*) AS club_size, count(*) FILTER (did_vote) AS n_cast,
    count(*) FILTER (vote = 'PRESENT') AS n_present,
    any_value(chamber_size) - club_size AS others_size, any_value(chamber_cast) - n_cast AS others_cast
FROM (
    SELECT *, count(*) OVER voting AS chamber_size, count(*) FILTER (did_vote) OVER voting AS chamber_cast
    FROM electronic_ballots
    WINDOW voting AS (PARTITION BY term, sitting, vote_id)
)
WHERE club IS NOT NULL
GROUP BY term, sitting, vote_id, club
HAVING club_size >= 5 AND 5 * n_cast <= club_size AND 2 * others_cast > others_size
