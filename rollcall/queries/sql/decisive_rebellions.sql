-- uses: loyalty_facts
SELECT term, sitting, vote_id,
    count(*) FILTER (vote_normalized = 'YES') AS yes_count, count(*) FILTER (vote_normalized = 'NO') AS no_count,
    count(*) FILTER (loyal = 'YES') AS loyal_yes, count(*) FILTER (loyal = 'NO') AS loyal_no,
    count(*) FILTER (NOT agrees_strict_voted) AS n_rebels, yes_count > no_count AS carried
FROM (SELECT *, if(NOT agrees_strict_voted, party_line_strict, vote_normalized) AS loyal FROM loyalty_facts)
GROUP BY term, sitting, vote_id
HAVING carried <> (loyal_yes > loyal_no)
