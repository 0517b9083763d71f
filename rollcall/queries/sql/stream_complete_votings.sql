SELECT term, sitting, vote_id, count(mp_id) AS n_ballots,
    count(*) FILTER (vote IN ('YES', 'NO', 'ABSTAIN')) AS n_cast, total_voted,
    CASE
        WHEN count(v.term) = 0 THEN 'no_header'
        WHEN kind IS DISTINCT FROM 'ELECTRONIC' THEN 'not_electronic'
        WHEN total_voted IS NULL THEN 'no_total'
        WHEN n_cast < total_voted THEN 'waiting'
        WHEN n_cast > total_voted THEN 'excess'
        ELSE 'complete'
    END AS status
FROM (SELECT DISTINCT * FROM votings) v FULL JOIN (SELECT DISTINCT * FROM ballots) USING (term, sitting, vote_id)
GROUP BY term, sitting, vote_id, kind, total_voted
