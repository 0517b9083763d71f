-- uses: people, identity_candidates
WITH RECURSIVE links AS (
    SELECT person_a AS source, person_b AS target FROM identity_candidates
    UNION ALL SELECT person_b, person_a FROM identity_candidates
), reach AS (
    SELECT person_id, person_id AS reached FROM people
    UNION SELECT person_id, target FROM reach JOIN links ON source = reached
), clusters AS (
    SELECT person_id, min(reached) AS cluster_id, count(*) AS n_aliases FROM reach GROUP BY ALL
)
SELECT DISTINCT person_id, cluster_id, n_aliases, count(DISTINCT term) OVER (PARTITION BY cluster_id) AS n_terms
FROM clusters JOIN people USING (person_id)
