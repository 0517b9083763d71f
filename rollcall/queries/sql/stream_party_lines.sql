-- uses: party_lines
SELECT term, sitting, vote_id, club_at_vote, yes_count, no_count, abstain_count, total_count, cohesion_voted,
    party_line_simple, party_line_strict
FROM party_lines
