"""Tests for validating and deduplicating raw files and their entries. The malformed documents are synthetic."""

import json
from datetime import timedelta

from rollcall.operators import documents, inspection, silver
from rollcall.schemas import RAW_FILE_SCHEMA
from tests.comparing import assert_same_rows, sorted_rows
from tests.samples import NOON, make_files_df, make_df, make_voting_json


def split_accepted_and_rejected(files):
    parsed = documents.parse_votings(files)
    accepted = documents.get_latest_valid_files(parsed)
    return accepted, documents.build_rejects(
        parsed, documents.find_superseded_paths(parsed, accepted)
    )


def test_keeps_latest_valid_file_and_breaks_ties_by_greatest_path(spark):
    later = NOON + timedelta(seconds=1)
    files = [
        ("z", NOON, make_voting_json(1, 1, 1, [], title="older")),
        ("a", later, make_voting_json("1", 1, 1, [], title="smaller path")),
        ("b", later, make_voting_json(1, "01", 1, [], title="winner")),
        ("c", later, make_voting_json(1, 1, 1, [], title="cut off")[:-1]),
    ]
    accepted, rejects = split_accepted_and_rejected(
        make_df(spark, RAW_FILE_SCHEMA, files)
    )
    assert sorted_rows(accepted, "title") == [("winner",)]
    assert sorted_rows(rejects, "file_path", "reason", "raw_text") == [
        ("a", "superseded", files[1][2]),
        ("c", "invalid_json", files[3][2]),
        ("z", "superseded", files[0][2]),
    ]


def test_ballot_entries_are_validated_individually(spark):
    votes = [
        (2, "A", "NO", {"1": "YES", "2": None, "x": "NO"}),
        {"club": "A"},
        ("2", "B", "YES"),
        5,
        (1,),
    ]
    accepted, rejects = split_accepted_and_rejected(
        make_files_df(spark, {"a": make_voting_json(1, 1, 1, votes, yes="many")})
    )
    assert sorted_rows(silver.extract_ballots(accepted), "mp_id", "club", "vote") == [
        (1, None, None),
        (2, "A", "NO"),
    ]
    assert sorted_rows(
        silver.extract_list_choices(accepted), "mp_id", "option_number", "vote"
    ) == [(2, 1, "YES")]
    assert {
        row.entry_index: (row.reason, json.loads(row.raw_text))
        for row in rejects.collect()
    } == {
        0: (
            "bad_option",
            {
                "MP": 2,
                "club": "A",
                "vote": "NO",
                "listVotes": {"1": "YES", "2": None, "x": "NO"},
            },
        ),
        1: ("bad_member_id", {"club": "A"}),
        2: ("repeated_member", {"MP": "2", "club": "B", "vote": "YES"}),
        3: ("bad_member_id", 5),
    }


def test_key_lookup_is_case_sensitive_and_ignores_nested_fields(spark):
    text = json.dumps(
        {"Term": 1, "sitting": 1, "votingNumber": 1, "papers": {"term": 1}}
    )
    _, rejects = split_accepted_and_rejected(make_files_df(spark, {"a": text}))
    assert sorted_rows(rejects, "reason") == [("bad_key",)]


def test_large_ballot_array_is_fully_deduplicated(spark):
    votes = [
        (mp_id % 30_000, "A", "YES" if mp_id < 30_000 else "NO")
        for mp_id in range(60_000)
    ]
    accepted, rejects = split_accepted_and_rejected(
        make_files_df(spark, {"a": make_voting_json(1, 1, 1, votes)})
    )
    assert_same_rows(
        silver.extract_ballots(accepted).groupBy("vote").count(), [("YES", 30_000)]
    )
    assert rejects.count() == 30_000


def test_parse_ballot_arrays_handles_different_json_root_types(spark):
    expected = {
        '{"votes": [{"MP": "1", "x": null}, 2, 2]}': (
            "processed",
            '[{"MP":"1","x":null},2,2]',
            3,
        ),
        '{"votes": null}': ("processed", "null", None),
        '{"votes": "łąka"}': ("processed", '"łąka"', None),
        '{"Votes": [], "a": {"votes": []}}': ("no_votes_key", None, None),
        '[{"votes": []}, null]': ("no_votes_key", None, None),
        '"busy"': ("no_votes_key", None, None),
        '"no votes today"': ("error", None, None),
        '[null, "votes"]': ("error", None, None),
        "null": ("error", None, None),
        '{"votes": []} and more': ("invalid_json", None, None),
    }
    parsed = inspection.parse_ballot_arrays(
        make_files_df(spark, {text: text for text in expected})
    )
    assert {row.file_path: row[1:] for row in parsed.collect()} == expected


def test_ballots_are_preserved_with_long_strings_deep_nesting_and_long_numbers(spark):
    def make_json_with_description(value: str) -> str:
        return f'{make_voting_json(1, 1, len(value), [(1, "A", "YES"), (1, "A", "NO")])[:-1]}, "description": {value}}}'

    valid = {
        "string": json.dumps("x" * 21_000_000),
        "deep": "[" * 1100 + "]" * 1100,
        "number": "1" * 2000,
    }
    invalid = {
        "too deep": "[" * 100_000 + "]" * 100_000,
        "not a number": "NaN",
        "single quotes": "'x'",
    }
    files = make_files_df(
        spark,
        {
            name: make_json_with_description(value)
            for name, value in (valid | invalid).items()
        },
    )
    accepted, rejects = split_accepted_and_rejected(files)
    assert sorted_rows(silver.extract_ballots(accepted), "vote") == [("YES",)] * 3
    expected_reasons = dict.fromkeys(valid, "repeated_member") | dict.fromkeys(
        invalid, "invalid_json"
    )
    assert (
        dict(sorted_rows(rejects.dropna(subset="raw_text"), "file_path", "reason"))
        == expected_reasons
    )
    assert sorted_rows(
        inspection.parse_ballot_arrays(files).dropna(), "file_path"
    ) == sorted_rows([(name,) for name in valid])


def test_ballot_arrays_are_extracted_without_reserialization(spark):
    votes = r'[1e400,123456789012345678901234567890123456789012,"\ud800",{"b":1.10,"a":"x \" y\\"}]'
    text = f'{{"votes": 1, "title": "\\"votes\\": []", "\\u0076otes" :\n {votes.replace(",", " , ")} }}'
    assert inspection.parse_ballot_arrays(make_files_df(spark, {"a": text})).first()[
        1:
    ] == ("processed", votes, 4)
