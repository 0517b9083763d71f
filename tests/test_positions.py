"""Tests for ideal points, factions and drift, using NumPy references and synthetic data with known structure."""

import random
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from rollcall.models import drift, factions, positions
from rollcall.queries import modelling
from rollcall.record import VotingRecord
from rollcall.sources.scratch import materialize
from tests.comparing import (
    assert_same_rows,
    load_cast_choices,
    connect_duckdb,
    sorted_rows,
)
from tests.samples import make_electronic_headers, make_voting_record

VOTE_SIGNS = {"YES": 1.0, "NO": -1.0}


def load_voting_vectors(data_dir: str) -> dict[int, dict[int, np.ndarray]]:
    """Return the non-zero voting vectors, keyed by term and then by member ID."""
    vectors_by_term = {}
    for term, votings in load_cast_choices(data_dir).items():
        voters = {
            mp_id
            for votes in votings.values()
            for mp_id, vote in votes.items()
            if vote in VOTE_SIGNS
        }
        vectors_by_term[term] = {
            m: np.array([VOTE_SIGNS.get(votes.get(m), 0) for votes in votings.values()])
            for m in sorted(voters)
        }
    return vectors_by_term


def make_polarized_ballots(term: int, bloc_sizes: tuple[int, int]) -> list[tuple]:
    """Generate ballots for 30 votings with two opposing blocs and some random noise."""
    rng = random.Random(term)
    ballots = []
    for vote_id in range(30):
        for mp_id in range(sum(bloc_sizes)):
            bloc_vote = "NO" if (vote_id + (mp_id < bloc_sizes[0])) % 2 else "YES"
            ballots.append(
                (
                    term,
                    1,
                    vote_id,
                    mp_id,
                    None,
                    rng.choice([bloc_vote] * 9 + ["NO", None]),
                )
            )
    return ballots


def make_unanimous_ballots(term: int, n_members: int) -> list[tuple]:
    return [
        (term, 1, vote_id, mp_id, None, "YES")
        for vote_id in range(3)
        for mp_id in range(n_members)
    ]


def test_ideal_points_match_leading_singular_vector(spark, data_dir):
    expected = []
    for term, member_vectors in load_voting_vectors(data_dir).items():
        matrix = np.array(list(member_vectors.values()))
        left_vectors, singular_values, _ = np.linalg.svd(
            matrix - matrix.mean(axis=0), full_matrices=False
        )
        axis = left_vectors[:, 0] * np.sign(
            left_vectors[np.abs(left_vectors[:, 0]).argmax(), 0]
        )
        variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
        expected += [
            (term, m, np.count_nonzero(member_vectors[m]), position, variance_ratio)
            for m, position in zip(member_vectors, axis)
        ]
    assert_same_rows(modelling.ideal_points(spark, data_dir), expected)


def test_distributed_ideal_points_match_single_task_result(spark):
    opposed_pair = [(3, 1, 1, 8, None, "NO"), (3, 1, 1, 9, None, "YES")]
    choices = make_voting_record(
        spark,
        make_polarized_ballots(1, (4, 7))
        + make_unanimous_ballots(2, 7)
        + opposed_pair
        + make_unanimous_ballots(4, 1),
    ).choices
    single_task, distributed = (
        np.array(sorted_rows(positions.ideal_points(choices, limit)))
        for limit in (1000, 1)
    )
    assert (distributed == single_task).all()
    assert single_task[11:, 3:] == pytest.approx(
        np.array([(0, 0)] * 7 + [(0.5**0.5, 1), (-(0.5**0.5), 1), (0, 0)])
    )


def test_factions_converge_and_explain_at_least_ten_percent_of_variance(
    spark, data_dir
):
    vectors_by_term = load_voting_vectors(data_dir)
    members_by_club = defaultdict(list)
    with connect_duckdb(data_dir) as connection:
        for term, club, mp_id in connection.sql(
            "SELECT DISTINCT term, club, mp_id FROM members ORDER BY 3"
        ).fetchall():
            if club is not None and mp_id in vectors_by_term.get(term, {}):
                members_by_club[term, club].append(mp_id)
    rows_by_key = {
        (row.term, row.club, row.mp_id): row
        for row in modelling.club_factions(spark, data_dir).collect()
    }
    within_sum_squares = total_sum_squares = 0
    for (term, club), mp_ids in members_by_club.items():
        if len(mp_ids) < 6:
            continue
        matrix, club_rows = np.array(
            [vectors_by_term[term][mp_id] for mp_id in mp_ids]
        ), [rows_by_key.pop((term, club, m)) for m in mp_ids]
        labels = np.array([row.faction for row in club_rows])
        assert labels[0] == 0 and labels.max() == 1
        distances = np.array(
            [
                ((matrix - matrix[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in (0, 1)
            ]
        )
        assert [row.distance for row in club_rows] == pytest.approx(
            np.choose(labels, distances)
        )
        assert [row.distance for row in club_rows] == pytest.approx(
            distances.min(axis=0)
        )
        within_sum_squares += distances.min(axis=0).sum()
        total_sum_squares += ((matrix - matrix.mean(axis=0)) ** 2).sum()
    assert not rows_by_key
    assert 0 < within_sum_squares <= 0.9 * total_sum_squares


def test_single_task_and_distributed_clustering_recover_known_factions(spark):
    members = [
        {"term": term, "mp_id": mp_id, "club": "A"}
        for term in (1, 2, 3)
        for mp_id in range(12)
    ]
    record = make_voting_record(
        spark,
        make_polarized_ballots(1, (4, 7))
        + make_unanimous_ballots(2, 6)
        + make_polarized_ballots(3, (2, 3)),
        members=members,
    )
    single_task, distributed = (
        factions.club_factions(record.choices, record.mps, max_cells_in_task=n)
        for n in (1000, 1)
    )
    assert_same_rows(distributed, single_task)
    assert [
        row[-1] for row in sorted_rows(single_task, "term", "mp_id", "faction")
    ] == [0] * 4 + [1] * 7 + [0] * 6


def test_ideal_points_and_factions_are_independent_of_task_size(spark, sample_dir):
    record = VotingRecord.open(spark, sample_dir)
    choices = materialize(record.choices)
    for model in (
        partial(positions.ideal_points, choices),
        partial(factions.club_factions, choices, record.mps),
    ):
        assert sorted_rows(model(max_cells_in_task=100)) == sorted_rows(model())


def test_drift_tracks_defector_across_id_changes_and_axis_sign_flip(spark):
    # Person 0 switches blocs between terms 1 and 2, which reverses which bloc is smaller.
    left_bloc_by_term = {1: range(6), 2: range(1, 6), 9: range(6)}
    mp_ids = {
        (term, person): (person + term) % 11
        for term in left_bloc_by_term
        for person in range(11)
    }
    ballots = [
        (
            term,
            sitting,
            vote_id,
            mp_id,
            None,
            "YES" if person in left_bloc_by_term[term] else "NO",
        )
        for (term, person), mp_id in mp_ids.items()
        for sitting in (0, 1)
        for vote_id in range(5)
    ]
    headers = [
        h | {"vote_date": f"{2000 + 2 * h['term'] + h['sitting']}-01-01"}
        for h in make_electronic_headers(ballots)
    ]
    record = make_voting_record(
        spark,
        ballots,
        headers,
        [(term, m, "Ewa", "k" * person) for (term, person), m in mp_ids.items()],
    )
    rows = drift.ideal_point_drift(
        record.choices, record.voting_meta, record.mps
    ).collect()
    assert len(rows) == 66
    assert {row.term: row.scale_term for row in rows} == {1: 1, 2: 1, 9: 9}
    nonzero_drifts = {
        (row.mp_id, row.year): row.drift for row in rows if abs(row.drift or 0) > 1e-6
    }
    # The blocs are 11 / sqrt(30) standard deviations apart, and the mean position of the 11 people is unchanged.
    defector_drift = nonzero_drifts.pop((mp_ids[2, 0], 2004))
    assert abs(defector_drift) == pytest.approx(10 / 30**0.5)
    assert list(nonzero_drifts.values()) == pytest.approx([-defector_drift / 10] * 10)


def test_positions_on_common_scale_are_correlated_across_terms(spark, sample_dir):
    drift_pdf = modelling.ideal_point_drift(spark, sample_dir).toPandas()
    assert (
        np.isfinite(drift_pdf.position).all()
        and not drift_pdf.duplicated(["term", "mp_id", "year"]).any()
    )
    assert drift_pdf.scale_term.nunique() < drift_pdf.term.nunique() / 2
    returning_members = drift_pdf[
        drift_pdf.year == drift_pdf.groupby("term").year.transform("min")
    ].dropna()
    assert (
        returning_members.position.corr(
            returning_members.position - returning_members.drift
        )
        > 0.7
    )
