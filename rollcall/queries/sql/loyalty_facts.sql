-- uses: electronic_ballots, party_lines, people
SELECT b.term, b.sitting, b.vote_id, v.vote_date AS date, v.title, v.topic,
    p.person_id, b.mp_id, p.first_name, p.last_name, p.birth_date, b.club AS club_at_vote, p.club AS club_end_of_term,
    p.district_name, p.voivodeship, p.education_level, p.profession, p.number_of_votes,
    CASE WHEN b.did_vote OR b.vote = 'ABSENT' THEN b.vote ELSE 'OTHER' END AS vote_normalized,
    b.did_vote, l.party_line_simple, l.party_line_strict, l.cohesion_voted, l.cohesion_all,
    CASE WHEN b.did_vote THEN b.vote = nullif(l.party_line_simple, 'TIE') END AS agrees_simple_voted,
    agrees_simple_voted IS TRUE AS agrees_simple_all,
    CASE WHEN b.did_vote THEN b.vote = l.party_line_strict END AS agrees_strict_voted,
    agrees_strict_voted IS TRUE AS agrees_strict_all
FROM electronic_ballots b
JOIN (SELECT DISTINCT * FROM votings) v USING (term, sitting, vote_id)
LEFT JOIN people p ON p.term = b.term AND p.mp_id = b.mp_id
LEFT JOIN party_lines l
    ON l.term = b.term AND l.sitting = b.sitting AND l.vote_id = b.vote_id AND l.club_at_vote = b.club
