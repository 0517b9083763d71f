-- uses: listed_sittings, document_manifest
SELECT term,
    (SELECT count(DISTINCT mp_id) FROM members m WHERE m.term = d.term) AS n_members,
    (SELECT count(DISTINCT sitting) FROM listed_sittings s WHERE s.term = d.term) AS n_proceedings,
    count(*) FILTER (doc_type = 'voting') AS n_votings,
    count(*) FILTER (doc_type = 'voting' AND status <> 'missing') AS n_landed,
    bool_or(doc_type = 'roster' AND status <> 'missing') AS roster_landed
FROM document_manifest d
WHERE term IS NOT NULL
GROUP BY term
