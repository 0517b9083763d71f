-- uses: party_lines
SELECT term, a.club_at_vote AS club_a, b.club_at_vote AS club_b, count(*) AS n_shared,
    count(*) FILTER (a.party_line_simple = b.party_line_simple) AS n_same,
    count(*) FILTER (list_sort([a.party_line_simple, b.party_line_simple]) = ['NO', 'YES']) AS n_opposed,
    100 * n_same / n_shared AS agreement_pct
FROM party_lines a JOIN party_lines b USING (term, sitting, vote_id)
WHERE a.club_at_vote < b.club_at_vote AND a.party_line_simple <> 'TIE' AND b.party_line_simple <> 'TIE'
GROUP BY 1, 2, 3
