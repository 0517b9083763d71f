"""Builders for small test inputs. All names, votes and malformed files are synthetic."""

import json
import os
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.operators import silver
from rollcall.record import VotingRecord
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.schemas import RAW_FILE_SCHEMA, INPUT_SCHEMAS, VOTING_KEY

NOON = datetime(2024, 3, 10, 12)


def make_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing fields are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame. ``schema`` is a StructType, a DDL string or the name of an input table."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_files_df(spark: SparkSession, texts_by_path: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame of raw files that share the same landing timestamp."""
    return make_df(
        spark,
        RAW_FILE_SCHEMA,
        [(path, NOON, text) for path, text in texts_by_path.items()],
    )


def write_inputs(directory: Path, **tables: Iterable) -> str:
    """Write all input tables to ``directory`` as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_raw(
    directory: Path, texts_by_path: Mapping[str, str], landed_at: datetime = NOON
) -> str:
    """Write each text to its relative path under ``directory``, with ``landed_at`` as the modification time."""
    for relative_path, text in texts_by_path.items():
        path = directory / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
        os.utime(path, (landed_at.timestamp(), landed_at.timestamp()))
    return str(directory)


def make_electronic_headers(ballots: Iterable[tuple]) -> list[dict]:
    """Build an ELECTRONIC header for each voting that has ballots."""
    return [
        dict(zip(VOTING_KEY, key), kind="ELECTRONIC")
        for key in sorted({ballot[:3] for ballot in ballots})
    ]


def make_voting_record(
    spark: SparkSession,
    ballots: list,
    votings: Iterable = (),
    members: Iterable = (),
    rules: Rules = DEFAULT_RULES,
) -> VotingRecord:
    """Build a VotingRecord from flat rows. If ``votings`` is omitted, all votings are electronic."""
    loaders = {
        "ballots": lambda: make_df(spark, "ballots", ballots),
        "voting_meta": lambda: silver.voting_meta(
            make_df(spark, "votings", votings or make_electronic_headers(ballots))
        ),
        "mps": lambda: silver.mps(make_df(spark, "members", members)),
    }
    return VotingRecord(loaders, rules)


def voting_path(
    term: int, sitting: int, voting_number: int, subdir: str = "proceeding"
) -> str:
    return f"votings/{term}/{subdir}/term{term}_proceeding{sitting}_vote{voting_number}.json"


def make_voting_json(term, sitting, voting_number, votes, **fields) -> str:
    """Serialize a voting as indented JSON. Each ballot is an (MP, club, vote, listVotes) tuple or any JSON value."""
    if isinstance(votes, list):
        votes = [
            (
                dict(zip(("MP", "club", "vote", "listVotes"), v))
                if isinstance(v, tuple)
                else v
            )
            for v in votes
        ]
    document = {
        "term": term,
        "sitting": sitting,
        "votingNumber": voting_number,
        "kind": "ELECTRONIC",
        "votes": votes,
    }
    return json.dumps(document | fields, indent=2, ensure_ascii=False)


# IDs on both sides of every bitmap and range-bucket boundary.
_MEMBER_IDS = [-65, -1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 62, 63, 64, 65, 127, 128, 2**40]
_SITTINGS = [-1, 1, 127, 128, 300, 900]
_VOTE_IDS = [-2, 0, 1, 2, 3, 5, 62, 63, 64, 65, 130]
_TERMS = [1, 2, 3, 4, 7, 2**33]
_CLUBS = ["Łąka", "łąka", "Zielony", "", None]
_EDGE_CASE_LABELS = ["PRESENT", "LISTED", "yes", "NO ", "", None]
_EDGE_CASE_DATES = [
    None,
    "2023-02-30T10:00:00",
    "2024-03-10",
    "2024-3-10T10:00:00",
    "2024-03-10T24:00:00",
    "soon",
]


def _make_edge_case_members(rng: random.Random) -> list[dict]:
    surnames = [
        "Kos",
        "Kosz",
        "KOŚ ",
        "Koszyk",
        "Kowal",
        "Lis",
        "Li s",
        "L",
        "--",
        None,
    ]
    surnames += [
        "ab" * 19 + suffix for suffix in ("", "c", "cd", "cde", "cdef", "xxxxxx")
    ]
    return [
        dict(
            term=term,
            mp_id=mp_id,
            first_name=rng.choice(["Ewa", "Ewa", "EWA", "E wa", "Jan", None]),
            last_name=rng.choice(surnames),
            birth_date=rng.choice(["1900-01-01"] * 8 + ["1970-05-06", None]),
            birth_location=rng.choice(["Dale", "dale", "Ford"] + [None] * 9),
            club=rng.choice(_CLUBS),
            active=rng.choice([True, False, None]),
            number_of_votes=rng.choice([0, 1200, None]),
            voivodeship=rng.choice(["north", None]),
            profession=rng.choice(["teacher", "", "  ", "\t", None]),
        )
        for term in [*_TERMS, 5]
        for mp_id in rng.sample([*_MEMBER_IDS, 999], 16)
    ]


def _make_edge_case_ballots(rng: random.Random, term: int) -> list[tuple]:
    clubs = {mp_id: rng.choice(_CLUBS[:1] * 3 + _CLUBS) for mp_id in _MEMBER_IDS}
    absent_ids, ballots = set(), []
    for sitting in _SITTINGS:
        for vote_id in sorted(rng.sample(_VOTE_IDS, 9)):
            party_lines = {
                club: rng.choice(["YES"] * 5 + ["NO"] * 4 + ["ABSTAIN", "PRESENT"])
                for club in _CLUBS
            }
            for mp_id in rng.sample(_MEMBER_IDS, len(_MEMBER_IDS) - 1):
                if rng.random() < 0.02:
                    clubs[mp_id] = rng.choice(_CLUBS)
                if rng.random() < (0.3 if mp_id in absent_ids else 0.04):
                    absent_ids ^= {mp_id}
                vote = rng.choice(
                    [party_lines[clubs[mp_id]]] * 80
                    + ["YES", "NO", "ABSTAIN"] * 3
                    + _EDGE_CASE_LABELS
                )
                ballots.append(
                    (
                        term,
                        sitting,
                        vote_id,
                        mp_id,
                        clubs[mp_id],
                        "ABSENT" if mp_id in absent_ids else vote,
                    )
                )
    return ballots


def _make_edge_case_header(rng: random.Random, key: tuple) -> dict:
    # 02:30 on 10 March 2024 falls in the DST gap of the test session's time zone.
    voted_at = datetime(2024, 3, 10, 1, 30) + timedelta(
        days=rng.choice([0, 0, 0, 31, 70, 400]),
        seconds=rng.choice([0, 1800, 3600, 5401, 7000]),
    )
    count_columns = [
        "majority_vote",
        "yes_votes",
        "no_votes",
        "abstain_votes",
        "not_participating",
        "present",
        "total_voted",
    ]
    return dict(
        zip(VOTING_KEY, key),
        vote_date=rng.choice([voted_at.isoformat()] * 30 + _EDGE_CASE_DATES),
        title=rng.choice(['Bill on "ferries"\nand ports', " ", None]),
        kind=rng.choice(["ELECTRONIC"] * 30 + ["electronic", "ON_LIST", None]),
        fetched_at=voted_at + timedelta(hours=rng.choice([1, 69, 71, 900])),
        **{name: rng.choice([None, None, rng.randrange(18)]) for name in count_columns},
    )


def _make_edge_case_voting_files(
    rng: random.Random, ballots: list[tuple], keys: list[tuple]
) -> list[tuple]:
    files = []
    for key in [*rng.sample(keys, 14), (1, 1000, 1), (50, 1, 1)]:
        for subdir in ["proceeding", "retry", "copy"][: rng.randint(1, 3)]:
            entries = [
                ballot[3:]
                for ballot in ballots
                if ballot[:3] == key and rng.random() < 0.9
            ]
            entries += [
                (str(rng.choice([1, 64, 777])), "Łąka", "NO"),
                (None, "Łąka", "YES"),
                ("8a",),
                7,
                None,
            ]
            entries += [
                (500, None, "LISTED", {"1": "YES", "2": None, "30": "SPOILED"}),
                (501, "", None, {"x": "NO"}),
            ]
            entries += [
                (600 + offset, "Nowy", rng.choice(["YES"] * 5 + ["NO"]))
                for offset in range(6)
            ]
            rng.shuffle(entries)
            votes = rng.choice([entries] * 6 + [[], None, "see annex"])
            text = make_voting_json(
                rng.choice([key[0], str(key[0])]),
                *key[1:],
                votes,
                yes=rng.choice([3, "3", 3.5, None]),
            )
            files.append(
                (
                    voting_path(*key, subdir),
                    NOON + timedelta(days=rng.randrange(2)),
                    text,
                )
            )
    malformed = [
        "",
        '{"term": 1, "votes": [',
        "{} {}",
        "503",
        "null",
        '"votes"',
        '"busy"',
        '["votes"]',
        '[{"MP": 1}]',
    ]
    malformed += [
        '{"code": 429}',
        make_voting_json(1, 1, "2b", []),
        make_voting_json(1, 1.0, 2, []),
        make_voting_json(None, 1, 2, []),
    ]
    return files + [
        (f"votings/damaged/{index}.json", NOON, text)
        for index, text in enumerate(malformed)
    ]


def _make_edge_case_roster_files() -> list[tuple]:
    def make_roster_json(club: str) -> str:
        valid_member = {
            "id": 1,
            "firstName": "Żaneta",
            "lastName": "Kos",
            "club": club,
            "active": True,
            "districtNum": 4,
        }
        mistyped_member = {
            "id": "064",
            "active": "yes",
            "districtNum": "4",
            "numberOfVotes": 1.5,
            "term": 99,
        }
        return json.dumps(
            [
                valid_member,
                mistyped_member,
                {"id": "1", "club": "again"},
                {"firstName": "Nobody"},
                5,
                {"id": 600},
            ]
        )

    next_day = NOON + timedelta(days=1)
    return [
        ("mps/1/term1_mps.json", next_day, make_roster_json("latest")),
        ("mps/term2_backup/term1_mps.json", NOON, make_roster_json("older")),
        ("mps/60/a/term60_mps.json", NOON, make_roster_json("smaller path")),
        ("mps/60/b/term60_mps.json", NOON, make_roster_json("greater path")),
        ("mps/60/c/term60_mps.json", next_day, make_roster_json("cut off")[:-9]),
        ("mps/3/term3_mps.json", NOON, '{"message": "try later"}'),
        ("mps/4/roster.json", NOON, make_roster_json("no term")),
        ("mps/7/term7_mps.json", NOON, "[]"),
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for all input tables, covering duplicates, nulls, ties, extreme IDs and malformed files."""
    rng = random.Random(seed)
    ballots = [
        ballot for term in _TERMS for ballot in _make_edge_case_ballots(rng, term)
    ]
    keys = sorted({ballot[:3] for ballot in ballots})
    listing_entries = [(0, None), (None, [1]), (1, [1, 2, 2, None]), (2, []), (1, [3])]
    proceedings = [
        {"number": n, "votings": v and [{"voting_number": number} for number in v]}
        for n, v in listing_entries
    ]
    base_tables = {
        "members": _make_edge_case_members(rng),
        "ballots": ballots,
        "votings": [
            _make_edge_case_header(rng, key)
            for key in [*keys[3:], (1, 2, 9), (5, 1, 1)]
        ],
        "list_choices": [
            (*ballot[:5], option, rng.choice(["YES", "NO", "ABSTAIN", "SPOILED", None]))
            for ballot in ballots[:60]
            for option in (1, 2, 70)
        ],
        "listings": [
            (1, NOON, proceedings),
            (1, NOON, [None, *proceedings[2:]]),
            (2, NOON, None),
            (60, NOON, []),
        ],
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 5 + 1)
        for name, rows in base_tables.items()
    }
    file_sizes = {
        "mps/1/term1_mps.json": 9,
        voting_path(1, 1, 1): 0,
        voting_path(1, 1, 2).upper(): 9,
        "stray.tmp": 0,
    }
    tables["landed_files"] = [(path, size, NOON) for path, size in file_sizes.items()]
    tables["voting_files"] = _make_edge_case_voting_files(
        rng, ballots, [key for key in keys if key[0] in (1, 2, 2**33)]
    )
    tables["roster_files"] = _make_edge_case_roster_files()
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
