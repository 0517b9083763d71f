-- uses: judged_entries
SELECT term, mp_id, entry ->> 'firstName' AS first_name, entry ->> 'lastName' AS last_name,
    entry ->> 'birthDate' AS birth_date, entry ->> 'birthLocation' AS birth_location, entry ->> 'club' AS club,
    CASE WHEN json_type(entry, 'active') = 'BOOLEAN' THEN (entry ->> 'active')::BOOLEAN END AS active,
    entry ->> 'districtName' AS district_name,
    CASE WHEN json_type(entry, 'districtNum') LIKE '%BIGINT' THEN (entry ->> 'districtNum')::BIGINT END AS district_num,
    entry ->> 'educationLevel' AS education_level,
    CASE WHEN json_type(entry, 'numberOfVotes') LIKE '%BIGINT' THEN (entry ->> 'numberOfVotes')::BIGINT END
        AS number_of_votes,
    entry ->> 'voivodeship' AS voivodeship, entry ->> 'profession' AS profession
FROM judged_entries
WHERE doc_type = 'roster' AND is_latest AND reason IS NULL
