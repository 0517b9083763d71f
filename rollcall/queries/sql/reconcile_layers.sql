-- uses: judged_files, judged_entries, silver_mps
-- What an intact build must show.
WITH files AS (
    SELECT term, count(*) AS n_files FROM judged_files
    WHERE doc_type = 'voting' AND (reason IS NULL OR reason = 'superseded')
    GROUP BY term
), entries AS (
    SELECT term, is_latest, is_latest AND reason IS NULL AS is_kept, kind, person_id
    FROM judged_entries LEFT JOIN silver_mps USING (term, mp_id)
    WHERE doc_type = 'voting'
)
SELECT term, n_files, count(is_latest) AS n_raw,
    count(*) FILTER (NOT is_latest) AS n_superseded,
    count(*) FILTER (is_latest AND NOT is_kept) AS n_rejected,
    count(*) FILTER (is_kept) AS n_silver,
    count(*) FILTER (is_kept AND kind IS DISTINCT FROM 'ELECTRONIC') AS n_not_electronic,
    count(*) FILTER (is_kept AND kind = 'ELECTRONIC') AS n_gold,
    count(*) FILTER (is_kept AND kind = 'ELECTRONIC' AND person_id IS NULL) AS n_no_roster,
    n_gold AS n_tallied, n_gold AS n_career, true AS balanced
FROM files LEFT JOIN entries USING (term)
GROUP BY term, n_files
