"""Test Banzhaf voting power against brute-force enumeration of all coalitions."""

import math
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.operators.power import compute_banzhaf_powers


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=5), st.integers(0, 4))
def test_banzhaf_powers_match_brute_force(seats, n_independents):
    weights = seats + [1] * n_independents
    expected = []
    for index, club_seats in enumerate(seats):
        coalition_weights = [
            sum(coalition)
            for coalition in product(
                *((0, w) for w in weights[:index] + weights[index + 1 :])
            )
        ]
        expected.append(
            sum(
                2 * weight <= sum(weights) < 2 * (weight + club_seats)
                for weight in coalition_weights
            )
            / len(coalition_weights)
        )
    assert compute_banzhaf_powers(seats, n_independents) == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_banzhaf_powers_scale_to_many_players():
    n = 20_000
    assert compute_banzhaf_powers([1], n) == pytest.approx(
        [math.comb(n, n // 2) / 2**n], rel=1e-9
    )
