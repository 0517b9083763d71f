-- uses: numbered_ballots
SELECT term, mp_id, (sum(count(*)) OVER member)::BIGINT AS n_absent, count(*) OVER member AS n_streaks,
    count(*) AS longest, arg_min(sitting, n) AS from_sitting, arg_min(vote_id, n) AS from_vote_id,
    arg_max(sitting, n) AS to_sitting, arg_max(vote_id, n) AS to_vote_id
FROM (
    SELECT *, n - row_number() OVER (PARTITION BY term, mp_id ORDER BY n) AS run
    FROM numbered_ballots
    WHERE vote = 'ABSENT'
)
GROUP BY term, mp_id, run
WINDOW member AS (PARTITION BY term, mp_id)
QUALIFY row_number() OVER (PARTITION BY term, mp_id ORDER BY longest DESC, run) = 1
