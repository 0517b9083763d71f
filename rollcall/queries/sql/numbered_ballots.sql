-- Each member's distinct ballots, numbered in the order of their votings.
SELECT *, row_number() OVER (PARTITION BY term, mp_id ORDER BY sitting, vote_id) AS n
FROM (SELECT DISTINCT * FROM ballots)
