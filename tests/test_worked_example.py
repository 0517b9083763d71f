"""Test against hand-calculated results for a small example assembly. All people, votes and files are synthetic.

                     club A        club B     none
    member           1  2  3  4    5  6       7
    sitting 1, no 1  Y  Y  Y  N    N  N       Y
    sitting 1, no 2  Y  Y  N  N    Y  absent  abstains
    sitting 2, no 1  N  N  P  Y*   Y  Y       null        P: present   *: now in club B

The data also includes a list voting, a header without ballots, a ballot without a header, and a few duplicate rows.
"""

import json
from datetime import datetime

import pytest

from rollcall.operators import networks, participation, similarity
from rollcall.schemas import GOLD_SCHEMAS
from tests.comparing import sorted_rows
from tests.samples import NOON, make_voting_record, voting_path, make_voting_json

Y, N = "YES", "NO"
VOTES_BY_VOTING = {
    (1, 1, 1): zip([*"AAAABB", None], [Y, Y, Y, N, N, N, Y]),
    (1, 1, 2): zip([*"AAAABB", None], [Y, Y, N, N, Y, "ABSENT", "ABSTAIN"]),
    (1, 2, 1): zip([*"AAABBB", None], [N, N, "PRESENT", Y, Y, Y, None]),
}
BALLOTS = [
    (*voting, mp_id, *entry)
    for voting, entries in VOTES_BY_VOTING.items()
    for mp_id, entry in enumerate(entries, 1)
]
BALLOTS += [
    (1, 2, 2, 1, "A", "LISTED"),
    (1, 2, 2, 5, "B", "LISTED"),
    (1, 3, 1, 9, None, "ABSENT"),
    BALLOTS[0],
]


def make_voting_header(sitting: int, vote_id: int, **fields) -> dict:
    return (
        dict(
            term=1,
            sitting=sitting,
            vote_id=vote_id,
            kind="ELECTRONIC",
            fetched_at=datetime(2024, 1, 12),
        )
        | fields
    )


def member(term: int, mp_id: int, full_name: str, club: str | None, **fields) -> dict:
    name_fields = dict(zip(("first_name", "last_name"), full_name.split()))
    return dict(
        term=term,
        mp_id=mp_id,
        birth_date="1970-01-01",
        club=club,
        **name_fields,
        **fields
    )


CORRECT_TOTALS = dict(
    yes_votes=4,
    no_votes=3,
    abstain_votes=0,
    not_participating=0,
    present=0,
    total_voted=7,
)
TABLES = {
    "ballots": BALLOTS,
    "votings": [
        *[
            make_voting_header(
                1,
                1,
                vote_date="2024-01-10T10:00:00",
                title="Bill",
                majority_vote=4,
                **CORRECT_TOTALS
            )
        ]
        * 2,
        make_voting_header(
            1,
            2,
            vote_date="2024-01-10",
            title="Bill",
            majority_vote=4,
            yes_votes=3,
            fetched_at=NOON,
        ),
        make_voting_header(
            2,
            1,
            vote_date="2024-02-05T09:00:00",
            title="bill",
            topic="adopt",
            yes_votes=2,
            total_voted=4,
        ),
        make_voting_header(2, 2, vote_date="2024-02-30", kind="ON_LIST"),
        make_voting_header(2, 3, title="Bill", total_voted=5),
    ],
    "members": [
        *[member(1, 1, "Ada Kos", "A", voivodeship="north")] * 2,
        member(1, 2, "Bo Lis", "A", voivodeship="north", profession=" "),
        member(1, 3, "Cy Mak", "A", voivodeship="north"),
        member(1, 4, "Di Nowak", "B", voivodeship="north"),
        member(1, 5, "Ed Orzeł", "B"),
        member(1, 6, "Flo Pak", "B"),
        member(1, 7, "Gus Rak", None, birth_location="Dale"),
        member(1, 8, "Gus Rak", None, birth_location="dale"),
        member(2, 11, "Ada Kos", "C"),
        member(2, 12, "ED ORZEL", "C"),
        member(2, 13, "Bo Liss", "A"),
    ],
    "list_choices": [
        *(
            (1, 2, 2, 1, "A", option, vote)
            for option, vote in enumerate([Y, N, "SPOILED"], 1)
        ),
        *((1, 2, 2, 5, "B", option, vote) for option, vote in enumerate([Y, None], 1)),
    ],
    "voting_files": [
        (
            voting_path(1, 1, 1),
            NOON,
            make_voting_json(
                1,
                1,
                1,
                [
                    *((n, "A", Y) for n in (1, 2, 3)),
                    (4, "A", "ABSTAIN"),
                    (5, None, N),
                    (8, "B", N),
                ],
            ),
        ),
        (
            voting_path(1, 4, 1),
            NOON,
            make_voting_json(
                1, 4, 1, [(1, "A", N, {"1": Y, "01": Y}), (1, "A", Y)], kind="LIST"
            ),
        ),
        (voting_path(1, 4, 2), NOON, '{"term": 1'),
    ],
    "roster_files": [
        (
            "mps/2/term2_mps.json",
            NOON,
            json.dumps([{"id": 11, "club": "D"}, {"id": "14", "club": None}]),
        )
    ],
    "listings": [
        *(
            (
                1,
                NOON,
                [{"number": 1, "votings": [{"voting_number": n} for n in numbers]}],
            )
            for numbers in ([1, 2], [2, None])
        ),
        (
            1,
            NOON,
            [
                {"number": 0},
                {"number": 4, "votings": [{"voting_number": n} for n in (1, 2, 3)]},
            ],
        ),
        (2, NOON, None),
    ],
    "landed_files": [
        (voting_path(1, 1, 2), 0, NOON),
        ("mps/1/term1_mps.json", 9, NOON),
        ("stray.tmp", 0, NOON),
    ],
}


def test_preview_returns_distinct_ballots_in_key_order(spark):
    record = make_voting_record(spark, BALLOTS[::-1], members=TABLES["members"][:2])
    assert participation.preview_votes(
        record.ballots, record.mps, n_rows=2
    ).collect() == [
        (1, 1, 1, 1, "Ada", "Kos", "A", Y),
        (1, 1, 1, 2, None, None, "A", Y),
    ]


def test_nearest_members_and_blocs_at_threshold_boundaries(spark):
    # Member 2 agrees with 1 and with 3 in exactly 18 of 20 votings; member 4 is one voting below the comparison minimum.
    choices = {1: [Y] * 20, 2: [N] * 2 + [Y] * 18, 3: [N] * 4 + [Y] * 16, 4: [Y] * 19}
    ballots = [
        (1, 1, n, mp_id, None, vote)
        for mp_id, votes in choices.items()
        for n, vote in enumerate(votes)
    ]
    record = make_voting_record(spark, ballots * 2, members=TABLES["members"][:3])
    blocs = sorted_rows(
        networks.detect_voting_blocs(record.pairs),
        "mp_id",
        "bloc_id",
        "bloc_size",
        "n_links",
    )
    assert blocs == [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1), (4, 4, 1, 0)]
    nearest_members = sorted_rows(
        similarity.nearest_members(record.pairs, record.mps, k=1)
    )
    assert nearest_members == [
        (1, 1, 1, 2, 20, 0.9, True),
        (1, 2, 1, 1, 20, 0.9, True),
        (1, 3, 1, 2, 20, 0.9, None),
    ]
