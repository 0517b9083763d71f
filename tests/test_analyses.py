"""Tests for the analysis operators on small, hand-checkable inputs. All members and votes are synthetic."""

from rollcall.operators import identity, outcomes, sequences, similarity
from tests.comparing import sorted_rows
from tests.samples import make_df, make_voting_record


def voting(vote_id: int, **votes_by_club: str) -> list[tuple]:
    """Build ballot rows from one code per member: Y (yes), N (no), A (abstain) or a dash (absent)."""
    labels = {"Y": "YES", "N": "NO", "A": "ABSTAIN", "-": "ABSENT"}
    member_votes = [
        (club, code) for club, codes in votes_by_club.items() for code in codes
    ]
    return [
        (1, 1, vote_id, mp_id, club, labels[code])
        for mp_id, (club, code) in enumerate(member_votes, start=1)
    ]


def test_club_spells_merge_across_sitting_ranges_and_split_on_club_change(spark):
    clubs_by_sitting = {
        1: "A",
        130: "A",
        131: None,
        132: "A",
        300: "A",
        600: "A",
        900: "B",
    }
    ballots = make_df(
        spark,
        "ballots",
        [(1, sitting, 1, 7, club) for sitting, club in clubs_by_sitting.items()],
    )
    assert sorted_rows(
        sequences.compute_club_spells(ballots),
        "spell_no",
        "club",
        "from_sitting",
        "to_sitting",
        "is_last",
    ) == [
        (1, "A", 1, 130, False),
        (2, None, 131, 131, False),
        (3, "A", 132, 600, False),
        (4, "B", 900, 900, True),
    ]


def test_absence_streak_ends_on_null_vote_and_ties_resolve_to_earliest(spark):
    votes = {62: "ABSENT", 65: "ABSENT", 66: None, 67: "ABSENT", 68: "ABSENT"}
    ballots = make_df(
        spark,
        "ballots",
        [(1, 1, vote_id, 7, None, vote) for vote_id, vote in votes.items()] * 2,
    )
    assert sorted_rows(sequences.compute_absence_streaks(ballots)) == [
        (1, 7, 4, 2, 2, 1, 62, 1, 65)
    ]


def test_large_numbering_gap_is_reported_as_single_row(spark):
    headers = make_df(
        spark, "votings", [(1, 1, vote_id) for vote_id in (0, 3, 4, 2**62)]
    )
    assert sorted_rows(
        sequences.find_numbering_gaps(headers), "gap_start", "gap_end"
    ) == [(1, 2), (5, 2**62 - 1)]


def test_rebellion_is_decisive_only_if_it_changes_outcome(spark):
    party_lines = make_voting_record(
        spark, voting(1, A="YYYN", B="NNN") + voting(2, A="YYYN", B="N")
    ).party_lines
    assert sorted_rows(outcomes.find_decisive_rebellions(party_lines)) == [
        (1, 1, 1, 3, 4, 4, 3, 1, False)
    ]


def test_walkout_requires_majority_turnout_among_other_members(spark):
    ballots = (
        voting(1, A="Y----", B="YY-")
        + voting(2, A="Y----", B="YY--")
        + voting(3, A="YY---", B="YYY")
    )
    assert sorted_rows(
        outcomes.find_club_walkouts(make_voting_record(spark, ballots).electronic),
        "vote_id",
        "club",
    ) == [(1, "A")]


def test_co_rebellion_includes_rebels_with_different_choices(spark):
    ballots = (
        voting(1, A="NAYYYYYY") + voting(2, A="NNYYYYYY") + voting(3, A="NYNYYYYY")
    )
    assert sorted_rows(
        similarity.find_co_rebellion_pairs(make_voting_record(spark, ballots).lined)
    ) == [(1, "A", 1, 2, 2, 3, 2, 2 / 3)]


def test_identity_clusters_link_transitively_across_typos_and_surname_change(spark):
    aliases = [
        ("Kowalska", None),
        ("Kowalski", None),
        ("Kovalsky", "Dale"),
        ("Nowak", "Dale"),
        ("Dudek", "Ford"),
    ]
    members = [
        (term, 1, "Ewa", name, "1970-01-02", birthplace)
        for term, (name, birthplace) in enumerate(aliases)
    ]
    clusters = identity.identity_clusters(
        make_voting_record(spark, [], members=members).mps
    )
    assert sorted_rows(clusters, "n_aliases", "n_terms") == [(1, 1)] + [(4, 4)] * 4
