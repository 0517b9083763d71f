-- uses: electronic_ballots, comparable_members
WITH RECURSIVE links AS (
    SELECT * FROM comparable_members WHERE 10 * n_same >= 9 * n_shared
), reach AS (
    SELECT term, mp_id, mp_id AS reached FROM electronic_ballots WHERE did_vote
    UNION SELECT r.term, r.mp_id, l.neighbour_id FROM reach r JOIN links l ON l.term = r.term AND l.mp_id = r.reached
)
SELECT term, mp_id, min(reached) AS bloc_id, count(*) AS bloc_size,
    (SELECT count(*) FROM links l WHERE l.term = r.term AND l.mp_id = r.mp_id) AS n_links
FROM reach r
GROUP BY term, mp_id
