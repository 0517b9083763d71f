-- uses: listed_sittings
SELECT format('mps/{0}/term{0}_mps.json', term) AS file_path, 'roster' AS doc_type, term,
    NULL::BIGINT AS sitting, NULL::BIGINT AS vote_id, format('term{}/MP', term) AS resource
FROM listings
UNION
SELECT format('votings/{0}/proceeding/term{0}_proceeding{1}_vote{2}.json', term, sitting, v.voting_number), 'voting',
    term, sitting, v.voting_number, format('term{}/votings/{}/{}', term, sitting, v.voting_number)
FROM (SELECT term, sitting, unnest(votings) AS v FROM listed_sittings)
WHERE v.voting_number IS NOT NULL
