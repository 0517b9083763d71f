"""Tests that ballot aggregations stay exact and avoid redundant scans, shuffles and sorts. All rows are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rollcall.functions.measures import rounded_pct, rounded_pct_above
from rollcall.operators.documents import parse_voting_keys, parse_votings
from rollcall.operators.reconciliation import count_raw_records
from rollcall.operators.sequences import compute_club_spells
from rollcall.queries import members
from rollcall.sources.inputs import read_input
from rollcall.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.samples import make_electronic_headers, make_voting_record
from tests.test_physical_plans import get_physical_plan


def test_rounded_pct_above_matches_rounding_then_comparing(spark):
    fractions = spark.range(0, 400).selectExpr(
        "id AS whole", "explode(sequence(0L, id)) AS part"
    )
    part, whole = F.col("part"), F.col("whole")
    equality_checks = [
        F.bool_and(
            rounded_pct_above(part, whole, threshold).eqNullSafe(
                rounded_pct(part, whole) > threshold
            )
        )
        for threshold in (0, 14.37, 14.375, 33.33, 66.667, 66.67, 70, 100)
    ]
    assert all(fractions.agg(*equality_checks).first())


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_electronic_ballot_filter_adds_no_shuffle_or_sort(cluster, odd_dir):
    plan = get_physical_plan(members.cast_ballots_report(cluster, odd_dir))
    assert plan.count("Exchange") == 3 and plan.count("Sort [") == 1


def test_tally_includes_only_votings_with_headers_and_ignores_duplicate_headers(spark):
    boundary_ids = [-(2**63), -1, 0, 1, 63, 64, 2**63 - 1]
    ballots = [
        (term, sitting, vote_id, 1, "A", "YES")
        for term in (1, 2)
        for sitting in boundary_ids
        for vote_id in boundary_ids
    ]
    tallied = make_voting_record(
        spark, ballots, make_electronic_headers(ballots[::3]) * 2
    ).tallied
    expected = [(*ballot[:3], 1) for ballot in ballots[::3]]
    assert_same_rows(
        tallied.select("term", "sitting", "vote_id", "total_count"), expected
    )


def test_careers_are_aggregated_by_person_in_one_shuffle(cluster, odd_dir):
    plan = get_physical_plan(members.person_careers(cluster, odd_dir))
    assert "Expand" not in plan and plan.count("hashpartitioning(person_id") == 1


def test_raw_record_counts_match_between_key_only_and_full_parsing(spark, odd_dir):
    files = read_input(spark, odd_dir, "voting_files")
    assert_same_rows(
        count_raw_records(parse_voting_keys(files)),
        count_raw_records(parse_votings(files)),
    )


def test_club_spells_match_reference_for_random_clubs_and_gaps(spark):
    rng, ballots, expected = random.Random(0), [], []
    candidate_ids = [-(2**63), *range(-64, 128), 2**63 - 2, 2**63 - 1]
    for mp_id in range(90):
        vote_ids = sorted(
            rng.sample(candidate_ids, rng.choice([2, 9, 100, len(candidate_ids)]))
        )
        clubs = rng.choices(
            ["A", "B", None], [rng.choice([1, 20, 5000]), 1, 1], k=len(vote_ids)
        )
        ballots += [
            (1, 1, vote_id, mp_id, club, "YES")
            for vote_id, club in zip(vote_ids, clubs)
        ]
        for spell_no, (club, run) in enumerate(
            groupby(zip(vote_ids, clubs), lambda ballot: ballot[1]), 1
        ):
            spell_vote_ids = [vote_id for vote_id, _ in run]
            expected.append(
                (
                    mp_id,
                    spell_no,
                    club,
                    spell_vote_ids[0],
                    spell_vote_ids[-1],
                    len(spell_vote_ids),
                )
            )
    spells = compute_club_spells(make_voting_record(spark, ballots).ballots)
    assert_same_rows(
        spells.select(
            "mp_id", "spell_no", "club", "from_vote_id", "to_vote_id", "n_ballots"
        ),
        expected,
    )


def test_club_spells_partition_count_scales_with_input_size(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("rollcall.sources.layout.INPUT_BYTES_PER_TASK", 100)
    monkeypatch.setattr("rollcall.sources.layout._MAX_TASKS", 12)
    assert (
        compute_club_spells(
            read_input(spark, odd_dir, "ballots")
        ).rdd.getNumPartitions()
        == 12
    )


def test_closest_other_club_avoids_sort_merge_join(cluster, odd_dir):
    assert "SortMergeJoin" not in get_physical_plan(
        members.closest_other_club(cluster, odd_dir)
    )
