-- uses: votes_enriched
SELECT term, mp_id, first_name, last_name, count(*) AS total_votes, count(nullif(vote, 'ABSENT')) AS attended
FROM votes_enriched
GROUP BY ALL
