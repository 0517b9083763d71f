-- uses: listed_sittings, document_manifest
SELECT term, sitting, count(status) AS n_listed,
    count(*) FILTER (status <> 'missing') AS n_skipped,
    count(*) FILTER (status = 'missing') AS n_to_fetch
FROM (SELECT DISTINCT term, sitting FROM listed_sittings) LEFT JOIN document_manifest USING (term, sitting)
GROUP BY ALL
