"""Tests that approximate distinct counts stay within their stated error bounds."""

from collections import defaultdict

import pytest

from rollcall.operators import sketches
from rollcall.queries import members
from rollcall.queries.sql import build_statement
from rollcall.record import VotingRecord
from tests.comparing import connect_duckdb


def load_person_days(data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"""
            SELECT DISTINCT person_id, vote_day
            FROM ballots
            JOIN ({build_statement("dated_votings")}) USING (term, sitting, vote_id)
            JOIN ({build_statement("people")}) USING (term, mp_id)
            WHERE vote IN ('YES', 'NO', 'ABSTAIN') AND vote_day IS NOT NULL
            """).fetchall()


def assert_estimates(row, person_days: list[tuple]) -> None:
    exact_counts = (len({person_id for person_id, _ in person_days}), len(person_days))
    assert (row.n_people, row.n_person_days) == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_approx_distinct_people_is_within_tolerance(spark, data_dir):
    person_days_by_period = defaultdict(list)
    for person_id, day in load_person_days(data_dir):
        for period in (str(day.year), "all"):
            person_days_by_period[period].append((person_id, day))
    estimates = members.approx_distinct_people(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(person_days_by_period)
    for row in estimates:
        assert_estimates(row, person_days_by_period[row.period])


def test_yearly_sketches_merge_over_year_range(spark, sample_dir):
    record = VotingRecord.open(spark, sample_dir)
    yearly_sketches = sketches.build_yearly_sketches(
        record.ballots, record.voting_meta, record.mps
    )
    person_days = [
        (person_id, day)
        for person_id, day in load_person_days(sample_dir)
        if 2012 <= day.year <= 2019
    ]
    assert_estimates(
        sketches.estimate_year_range(yearly_sketches, 2012, 2019).first(), person_days
    )
