-- uses: party_lines
SELECT term, threshold, count(*) AS n_groups, count(*) FILTER (has_line) AS n_lines,
    sum(if(has_line, voted_count, 0))::BIGINT AS n_compared, sum(if(has_line, max_votes, 0))::BIGINT AS n_agree,
    100 * n_agree / nullif(n_compared, 0) AS loyalty_pct
FROM (
    SELECT *, party_line_simple <> 'TIE' AND cohesion_voted > threshold AS has_line
    FROM (SELECT *, unnest([40, 50, 60, 70, 80, 90]) AS threshold FROM party_lines)
    WHERE club_at_vote IS NOT NULL AND voted_count > 0
)
GROUP BY term, threshold
