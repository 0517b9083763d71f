-- Distinct roster entries with their name keys and identity hash.
SELECT *, sha256(concat_ws('|', first_name_key, last_name_key, birth_date)) AS person_id
FROM (
    SELECT DISTINCT *,
        regexp_replace(regexp_replace(
            translate(lower(first_name), 'ąćęłńóśźż', 'acelnoszz'), '[^a-z ]', '', 'g'), ' +', ' ', 'g')
            AS first_name_key,
        regexp_replace(regexp_replace(
            translate(lower(last_name), 'ąćęłńóśźż', 'acelnoszz'), '[^a-z ]', '', 'g'), ' +', ' ', 'g')
            AS last_name_key
    FROM members
)
