-- uses: mp_career
SELECT *, (rank() OVER (PARTITION BY term ORDER BY participation_pct DESC))::INT AS participation_rank,
    if(loyalty_pct IS NULL, NULL, rank() OVER (PARTITION BY term ORDER BY loyalty_pct DESC NULLS LAST))::INT
        AS loyalty_rank,
    if(club IS NULL, NULL, median(loyalty_pct) OVER (PARTITION BY term, club)) AS club_median_loyalty
FROM (
    SELECT term, mp_id, club_end_of_term AS club, 100 * n_voted / n_votes_total AS participation_pct,
        loyalty_strict_voted_pct AS loyalty_pct
    FROM mp_career
)
