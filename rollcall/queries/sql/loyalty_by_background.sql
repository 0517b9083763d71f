-- uses: loyalty_facts
SELECT attribute, attribute_value, count(DISTINCT (term, mp_id)) AS n_members, count(*) AS n_ballots,
    count(*) FILTER (did_vote) AS n_voted, 100 * avg(agrees_strict_voted::INT) AS loyalty_pct
FROM (
    SELECT *, unnest(['voivodeship', 'education_level', 'profession']) AS attribute,
        unnest([voivodeship, education_level, profession]) AS attribute_value
    FROM loyalty_facts
    WHERE person_id IS NOT NULL
)
GROUP BY ALL
