WITH timed AS (
    SELECT DISTINCT term, sitting, vote_id, vote_date, try_strptime(vote_date, '%Y-%m-%dT%H:%M:%S') AS held_at
    FROM votings
    WHERE strftime(held_at, '%Y-%m-%dT%H:%M:%S') = vote_date
), gaps AS (
    SELECT *, epoch(held_at - lag(held_at) OVER (PARTITION BY term, sitting ORDER BY held_at)) AS gap FROM timed
)
SELECT term, sitting, min(vote_date) AS block_start, max(vote_date) AS block_end, count(*) AS n_votings,
    min(vote_id) AS min_vote_id, max(vote_id) AS max_vote_id
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY term, sitting ORDER BY held_at) AS block FROM gaps)
GROUP BY term, sitting, block
