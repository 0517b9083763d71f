"""Tests for the gold tables on a six-member chamber, with hand-computed expected values."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.functions.labels import PRESERVED_LABELS
from rollcall.rules import Rules
from tests.comparing import assert_same_rows, sorted_rows
from tests.samples import make_voting_record

# Member 3 changes club, member 5 has no club, and member 6 is missing from the roster.
VOTINGS = {
    (1, 1): [
        ("A", "YES"),
        ("A", "YES"),
        ("A", "NO"),
        ("B", "NO"),
        (None, "YES"),
        ("B", "NO"),
    ],
    (1, 2): [
        ("A", "YES"),
        ("A", "NO"),
        ("A", "ABSENT"),
        ("B", "ABSENT"),
        (None, "ABSENT"),
        ("B", "PRESENT"),
    ],
    (2, 1): [
        ("A", "ABSTAIN"),
        ("A", "ABSENT"),
        ("B", "YES"),
        ("B", "YES"),
        (None, "NO"),
        ("B", "YES"),
    ],
    (2, 2): [("A", "YES"), ("A", "LISTED")],
}
BALLOTS = [
    (10, *key, mp_id, *ballot)
    for key, row in VOTINGS.items()
    for mp_id, ballot in enumerate(row, start=1)
]
VOTING_KINDS = {
    (1, 1): "ELECTRONIC",
    (1, 2): "ELECTRONIC",
    (2, 1): "ELECTRONIC",
    (2, 2): "ON_LIST",
    (2, 3): "ELECTRONIC",
}
VOTING_HEADERS = [
    {"term": 10, "sitting": key[0], "vote_id": key[1], "kind": kind}
    for key, kind in VOTING_KINDS.items()
]
MEMBERS = [
    (10, mp_id, "Ewa", name)
    for mp_id, name in enumerate(["Kos", "Lis", "Nowak", "Sowa", "Wilk"], start=1)
]


@pytest.fixture
def record(spark):
    """Return a voting record with every input row duplicated; duplicates must not affect the results."""
    return make_voting_record(spark, BALLOTS * 2, VOTING_HEADERS * 2, MEMBERS * 2)


def make_single_club_ballots(vote_id: int, **counts: int) -> list[tuple]:
    votes = [label for label, count in counts.items() for _ in range(count)]
    return [(1, 1, vote_id, mp_id, "A", vote) for mp_id, vote in enumerate(votes)]


def test_party_lines(record):
    expected = [
        (10, 1, 1, "A", 2, 1, 0, 0, 0, 0, 3, 3, 2, 66.67, 66.67, 1, "YES", None),
        (10, 1, 1, "B", 0, 2, 0, 0, 0, 0, 2, 2, 2, 100.0, 100.0, 1, "NO", "NO"),
        (10, 1, 1, None, 1, 0, 0, 0, 0, 0, 1, 1, 1, 100.0, 100.0, 1, "YES", "YES"),
        (10, 1, 2, "A", 1, 1, 0, 1, 0, 0, 2, 3, 1, 50.0, 33.33, 2, "TIE", None),
        (10, 1, 2, "B", 0, 0, 0, 1, 0, 1, 0, 2, 0, None, 0.0, 3, None, None),
        (10, 1, 2, None, 0, 0, 0, 1, 0, 0, 0, 1, 0, None, 0.0, 3, None, None),
        (
            10,
            2,
            1,
            "A",
            0,
            0,
            1,
            1,
            0,
            0,
            1,
            2,
            1,
            100.0,
            50.0,
            1,
            "ABSTAIN",
            "ABSTAIN",
        ),
        (10, 2, 1, "B", 3, 0, 0, 0, 0, 0, 3, 3, 3, 100.0, 100.0, 1, "YES", "YES"),
        (10, 2, 1, None, 0, 1, 0, 0, 0, 0, 1, 1, 1, 100.0, 100.0, 1, "NO", "NO"),
    ]
    assert_same_rows(record.party_lines, expected)


def test_loyalty_flags(record):
    flag_codes = {True: "T", False: "F", None: "-"}
    facts = record.loyalty_facts.orderBy("sitting", "vote_id", "mp_id").collect()
    assert ["".join(flag_codes[flag] for flag in fact[-4:]) for fact in facts] == [
        *["TT-F", "TT-F", "FF-F", "TTTT", "-F-F", "TTTT"],
        *["-F-F"] * 6,
        *["TTTT", "-F-F", "TTTT", "TTTT", "-F-F", "TTTT"],
    ]
    assert [fact.last_name for fact in facts[:6]] == [
        "Kos",
        "Lis",
        "Nowak",
        "Sowa",
        "Wilk",
        None,
    ]


def test_mp_career(record):
    assert sorted_rows(record.mp_career, "mp_id", *record.mp_career.columns[-8:]) == [
        (1, 3, 3, 0, 0, 100.0, 66.67, 100.0, 33.33),
        (2, 3, 2, 1, 0, 100.0, 33.33, None, 0.0),
        (3, 3, 2, 1, 0, 50.0, 33.33, 100.0, 33.33),
        (4, 3, 2, 1, 0, 100.0, 66.67, 100.0, 66.67),
        (5, 3, 2, 1, 0, None, 0.0, None, 0.0),
        (6, 3, 2, 0, 0, 100.0, 66.67, 100.0, 66.67),
    ]


def test_agreement_is_computed_per_club_for_member_who_changed_club(record):
    agreement = record.mp_vs_all_parties.collect()
    person_id = record.mps.filter("mp_id = 3").first().person_id
    assert len(agreement) == 20
    assert sorted_rows(
        [row[2:] for row in agreement if row.person_id == person_id]
    ) == [
        ("A", None, 0, 1, 1, 0.0),
        ("A", "B", 1, 1, 1, 100.0),
        ("B", None, 0, 1, 1, 0.0),
        ("B", "A", 0, 1, 1, 0.0),
        ("B", "B", 1, 1, 1, 100.0),
    ]


def test_threshold_applies_to_rounded_cohesion(spark):
    ballots = (
        make_single_club_ballots(1, YES=7, NO=3)
        + make_single_club_ballots(2, YES=1405, NO=602)
        + make_single_club_ballots(3, YES=5, NO=2)
    )
    party_lines = sorted_rows(
        make_voting_record(spark, ballots).party_lines,
        "vote_id",
        "cohesion_voted",
        "party_line_strict",
    )
    assert party_lines == [(1, 70.0, None), (2, 70.0, None), (3, 71.43, "YES")]


def test_tie_has_no_strict_party_line_even_with_low_threshold(spark):
    ballots = make_single_club_ballots(1, YES=2, NO=2) + make_single_club_ballots(
        2, YES=2, NO=1, ABSTAIN=1
    )
    party_lines = make_voting_record(
        spark, ballots, rules=Rules(threshold=40)
    ).party_lines
    assert sorted_rows(party_lines, "vote_id", "party_line_strict") == [
        (1, None),
        (2, "YES"),
    ]


def test_preserved_present_label_is_not_counted_as_other(spark):
    record = make_voting_record(
        spark,
        BALLOTS,
        VOTING_HEADERS,
        MEMBERS,
        Rules(kept_labels=(*PRESERVED_LABELS, "PRESENT")),
    )
    assert sorted_rows(
        record.party_lines.filter("present_count > 0"), "club_at_vote", "other_count"
    ) == [("B", 0)]
    assert sorted_rows(record.mp_career.filter("n_present_no_vote > 0"), "mp_id") == [
        (6,)
    ]


def test_voting_kind_is_configurable(spark):
    party_lines = make_voting_record(
        spark, BALLOTS, VOTING_HEADERS, rules=Rules(kind="ON_LIST")
    ).party_lines
    assert sorted_rows(party_lines, "sitting", "vote_id", "total_count") == [(2, 2, 2)]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(
            st.integers(1, 2), st.just(1), st.integers(1, 3), st.integers(60, 68)
        ),
        st.tuples(
            st.sampled_from(["A", "B", None]),
            st.sampled_from([*PRESERVED_LABELS, "PRESENT", None]),
        ),
        min_size=15,
    )
)
def test_totals_reconcile_and_overall_rates_never_exceed_voted_rates(spark, ballots):
    record = make_voting_record(
        spark, [(*key, *ballot) for key, ballot in ballots.items()]
    )
    party_lines = record.party_lines.collect()
    careers = record.mp_career.collect()
    assert (
        sum(line.total_count for line in party_lines)
        == sum(career.n_votes_total for career in careers)
        == len(ballots)
    )
    assert sum(line.voted_count for line in party_lines) == sum(
        career.n_voted for career in careers
    )
    for line in party_lines:
        assert line.cohesion_all <= (line.cohesion_voted or 0)
        assert line.party_line_strict in (None, line.party_line_simple)
    for career in careers:
        assert career.loyalty_simple_all_pct <= (career.loyalty_simple_voted_pct or 0)
        assert career.loyalty_strict_all_pct <= (career.loyalty_strict_voted_pct or 0)
