-- uses: electronic_ballots, party_lines, people
SELECT p.person_id, term, b.club AS club_at_vote, l.club_at_vote AS evaluated_club,
    count(*) FILTER (b.vote = l.party_line_strict) AS n_agree,
    count(*) FILTER (b.did_vote) AS n_compared,
    count(*) AS n_votes_total,
    round(n_agree / nullif(n_compared, 0) * 100, 2) AS agreement_pct
FROM electronic_ballots b
JOIN party_lines l USING (term, sitting, vote_id)
LEFT JOIN people p USING (term, mp_id)
WHERE l.party_line_strict IS NOT NULL
GROUP BY 1, 2, 3, 4
