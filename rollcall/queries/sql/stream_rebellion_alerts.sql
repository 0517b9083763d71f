-- uses: judged_entries
WITH choices AS (
    SELECT file_path, term, sitting, vote_id, mp_id, entry ->> 'club' AS club, entry ->> 'vote' AS vote
    FROM judged_entries
    WHERE doc_type = 'voting' AND kind = 'ELECTRONIC' AND reason IS NULL AND vote IN ('YES', 'NO', 'ABSTAIN')
), strict_lines AS (
    SELECT file_path, club, vote AS party_line_strict
    FROM choices
    GROUP BY file_path, club, vote
    QUALIFY round(count(*) / sum(count(*)) OVER (PARTITION BY file_path, club) * 100, 2) > 70
)
SELECT * FROM choices JOIN strict_lines USING (file_path, club) WHERE vote <> party_line_strict
