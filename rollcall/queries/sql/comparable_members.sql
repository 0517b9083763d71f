-- uses: member_similarity
-- Members who share at least 20 votings, in both directions.
SELECT term, unnest([mp_a, mp_b]) AS mp_id, unnest([mp_b, mp_a]) AS neighbour_id, n_shared, n_same
FROM member_similarity
WHERE n_shared >= 20
