-- uses: people
WITH seats AS (SELECT term, list(DISTINCT person_id) AS ids FROM people GROUP BY term)
SELECT a.term, len(a.ids) AS n_people, len(list_intersect(a.ids, b.ids)) AS n_returning,
    n_people - n_returning AS n_new, len(b.ids) - n_returning AS n_departed,
    100 * n_returning / len(b.ids) AS retention_pct
FROM seats a JOIN seats b ON b.term = a.term - 1
