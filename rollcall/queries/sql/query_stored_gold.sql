-- uses: cohesion_report, cast_ballots_report, top_agreement, loyalty_report, preview_votes, lowest_attendance
SELECT report, position, term, sitting, vote_id, mp_id, person_id, first_name, last_name, club_at_vote, evaluated_club,
    vote, vote_normalized, party_line_simple, cohesion_voted, n_agree, n_compared, n_votes_total, agreement_pct,
    n_voted, loyalty_simple_voted_pct, total_votes, attended
FROM (
    SELECT 'cohesion_report' AS report, * FROM cohesion_report
    UNION ALL BY NAME SELECT 'cast_ballots_report' AS report, * FROM cast_ballots_report
    UNION ALL BY NAME SELECT 'top_agreement' AS report, * FROM top_agreement
    UNION ALL BY NAME SELECT 'loyalty_report' AS report, * FROM loyalty_report
    UNION ALL BY NAME SELECT 'preview_votes' AS report, * FROM preview_votes
    UNION ALL BY NAME SELECT 'lowest_attendance' AS report, * FROM lowest_attendance
)
