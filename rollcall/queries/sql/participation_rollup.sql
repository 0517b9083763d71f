SELECT
    CASE WHEN grouping(sitting) = 0 THEN 'sitting' WHEN grouping(club) = 0 THEN 'club'
        WHEN grouping(term) = 0 THEN 'term' ELSE 'all' END AS level,
    term, sitting, club, count(*) AS n_ballots, count(DISTINCT (term, sitting, vote_id)) AS n_votings,
    count(DISTINCT (term, mp_id)) AS n_members, count(*) FILTER (vote IN ('YES', 'NO', 'ABSTAIN')) AS n_voted,
    count(nullif(vote, 'ABSENT')) AS n_attended, 100 * n_attended / n_ballots AS attendance_pct
FROM (SELECT DISTINCT * FROM ballots)
GROUP BY GROUPING SETS ((term, sitting), (term, club), (term), ())
HAVING count(*) > 0
