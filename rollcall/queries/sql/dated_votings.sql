SELECT DISTINCT *, try_cast(regexp_extract(vote_date, '^\d{4}-\d\d-\d\d') AS DATE) AS vote_day FROM votings
