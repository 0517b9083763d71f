-- uses: people
WITH RECURSIVE parents AS (
    SELECT a.term, a.club, b.club AS parent_club, count(DISTINCT b.person_id) AS n_shared
    FROM people a LEFT JOIN people b ON b.term = a.term - 1 AND b.person_id = a.person_id AND b.club IS NOT NULL
    WHERE a.club IS NOT NULL
    GROUP BY a.term, a.club, b.club
    QUALIFY row_number() OVER (PARTITION BY a.term, a.club ORDER BY n_shared DESC, b.club) = 1
), descent AS (
    SELECT *, term AS origin_term, club AS origin_club, 0 AS depth FROM parents WHERE parent_club IS NULL
    UNION ALL
    SELECT p.*, d.origin_term, d.origin_club, d.depth + 1
    FROM parents p JOIN descent d ON d.term = p.term - 1 AND d.club = p.parent_club
)
SELECT * FROM descent
