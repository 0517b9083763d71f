WITH b AS (SELECT DISTINCT * FROM ballots)
SELECT 'ballots_without_header' AS problem, term, sitting, vote_id, NULL::BIGINT AS mp_id, count(*) AS n_ballots
FROM b ANTI JOIN votings USING (term, sitting, vote_id) GROUP BY term, sitting, vote_id
UNION
SELECT 'header_without_ballots', term, sitting, vote_id, NULL, 0
FROM votings ANTI JOIN b USING (term, sitting, vote_id) WHERE kind = 'ELECTRONIC'
UNION
SELECT 'unknown_member', term, NULL, NULL, mp_id, count(*)
FROM b ANTI JOIN members USING (term, mp_id) GROUP BY term, mp_id
UNION
SELECT 'member_without_ballots', term, NULL, NULL, mp_id, 0
FROM members ANTI JOIN b USING (term, mp_id) WHERE term IN (SELECT term FROM b)
