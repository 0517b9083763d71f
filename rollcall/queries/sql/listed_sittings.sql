SELECT term, p.number AS sitting, p.votings
FROM (SELECT term, unnest(proceedings) AS p FROM listings)
WHERE p.number IS NOT NULL
