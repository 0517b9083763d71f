-- uses: comparable_members, people
SELECT c.term, c.mp_id,
    (row_number() OVER (PARTITION BY c.term, c.mp_id ORDER BY n_same / n_shared DESC, n_shared DESC, neighbour_id))::INT
        AS position,
    neighbour_id, n_shared, n_same / n_shared AS similarity, a.club = b.club AS same_club
FROM comparable_members c
LEFT JOIN people a ON a.term = c.term AND a.mp_id = c.mp_id
LEFT JOIN people b ON b.term = c.term AND b.mp_id = c.neighbour_id
QUALIFY position <= 5
