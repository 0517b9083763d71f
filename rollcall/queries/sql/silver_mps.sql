-- uses: delivered_members
SELECT sha256(concat_ws('|', name_keys[1], name_keys[2], birth_date)) AS person_id, * EXCLUDE (term, name_keys), term
FROM (
    SELECT *,
        list_transform([first_name, last_name], lambda name: regexp_replace(regexp_replace(
            translate(lower(name), 'ąćęłńóśźż', 'acelnoszz'), '[^a-z ]', '', 'g'), ' +', ' ', 'g')) AS name_keys
    FROM delivered_members
)
