-- uses: party_lines
WITH titled AS (
    SELECT DISTINCT term, sitting, vote_id, title, topic, yes_votes >= majority_vote AS passed
    FROM votings SEMI JOIN party_lines USING (term, sitting, vote_id)
    WHERE title IS NOT NULL
), finals AS (
    SELECT *, count(*) OVER (PARTITION BY term, title) AS n_votings
    FROM titled
    QUALIFY row_number() OVER (PARTITION BY term, title ORDER BY sitting DESC, vote_id DESC) = 1
)
SELECT l.term, t.title, club_at_vote AS club, n_votings,
    count(*) FILTER (party_line_simple = 'YES') AS n_for,
    count(*) FILTER (party_line_simple = 'NO') AS n_against,
    count(*) FILTER (party_line_simple = 'ABSTAIN') AS n_abstained,
    f.sitting AS final_sitting, f.vote_id AS final_vote_id, f.topic AS final_topic,
    max(party_line_simple) FILTER (l.sitting = f.sitting AND l.vote_id = f.vote_id) AS final_line,
    f.passed AS final_passed
FROM party_lines l JOIN titled t USING (term, sitting, vote_id) JOIN finals f USING (term, title)
WHERE club_at_vote IS NOT NULL
GROUP BY ALL
