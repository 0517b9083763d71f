"""Edge-case tests for column expressions."""

import hashlib
import json
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.functions import dates, json_values, labels, measures, names, paths, text
from rollcall.schemas import BIGINT, BOOLEAN
from tests.samples import make_df

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)


def apply_to_values(spark, column_fn, values) -> dict:
    """Apply a column function to string values and return a mapping from input to output."""
    df = make_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def assert_maps(spark, column_fn, expected: dict) -> None:
    assert apply_to_values(spark, column_fn, expected) == expected


def test_normalize_vote_preserves_only_exact_label_matches(spark):
    expected = {"YES": "YES", "ABSENT": "ABSENT"} | dict.fromkeys(
        ["PRESENT", "yes", "NO ", "", None], "OTHER"
    )
    assert_maps(spark, labels.normalize_vote, expected)


def test_abstain_counts_as_cast_and_null_as_not_attended(spark):
    assert_maps(
        spark,
        labels.is_cast,
        {"ABSTAIN": True, "ABSENT": False, "PRESENT": False, None: False},
    )
    assert_maps(
        spark,
        labels.is_attended,
        {"PRESENT": True, "": True, "ABSENT": False, None: False},
    )


def test_name_key(spark):
    expected = {
        "Żółć-Bąk": "zolcbak",
        "Jan  Paweł": "jan pawel",
        "Müller": "mller",
        " a\t- b ": " a b ",
        None: None,
    }
    assert_maps(spark, names.name_key, expected)


def test_name_key_accepts_custom_transliteration(spark):
    assert_maps(
        spark,
        lambda name: names.name_key(name, ("üé", "ue")),
        {"René Müller": "rene muller"},
    )


def test_person_id_omits_null_fields_from_hash(spark):
    hash_inputs = {"1970-01-02": "ewa|kos |1970-01-02", None: "ewa|kos "}
    expected = {
        birth_date: hashlib.sha256(key.encode()).hexdigest()
        for birth_date, key in hash_inputs.items()
    }
    assert_maps(
        spark,
        lambda birth_date: names.person_id(F.lit("EWA"), F.lit("Koś "), birth_date),
        expected,
    )


def test_deletion_variants(spark):
    expected = {"abc": ["a", "ab", "abc", "ac", "b", "bc", "c"], "a": ["", "a"]}
    assert_maps(
        spark, lambda word: F.sort_array(names.deletion_variants(word, 2)), expected
    )


def test_rounded_pct_divides_before_scaling_and_handles_zero_denominator(spark):
    df = make_df(spark, "part bigint, whole bigint", [(23, 160), (1405, 2007), (0, 0)])
    percentages = df.select(
        measures.rounded_pct(F.col("part"), F.col("whole"))
    ).collect()
    assert [row[0] for row in percentages] == [14.37, 70.0, None]


def test_vote_day_returns_null_for_invalid_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "0000-00-00T00:00:00",
        " 2024-02-29",
        "",
        None,
    ]
    assert_maps(
        spark,
        dates.vote_day,
        {"2024-02-29 or so": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_timestamps_round_trip_regardless_of_time_zone(spark):
    valid = ["2024-03-10T02:30:00", "1969-12-31T23:59:59", "0999-01-01T00:00:00"]
    invalid = [
        f"2024-03-10{time}"
        for time in ("", "T24:00:00", "T23:59:60", "T10:00:00Z", "T10:00:00\n")
    ]
    expected = dict(zip(valid, valid)) | dict.fromkeys(invalid)
    assert_maps(
        spark,
        lambda value: dates.format_epoch_seconds(dates.parse_epoch_seconds(value)),
        expected,
    )


def test_term_is_parsed_from_file_name_only(spark):
    assert_maps(
        spark,
        paths.file_term,
        {"term1/term10_x.json": 10, "term7": 7, "term1/a_term2.json": None},
    )
    assert_maps(
        spark,
        paths.roster_term,
        {"term1/term9_mps.json": 9, "term9_mps.json~": None, "term_mps.json": None},
    )


def test_parsing_requires_exactly_one_strict_json_value(spark):
    valid = [" null\n", "0", '{"a": 1, "a": 2}', "[]"]
    invalid = [
        "",
        " ",
        "{} x",
        "{}{}",
        "1, 2",
        "1]",
        "1] [2",
        "[1,]",
        "NaN",
        "{'a': 1}",
        "007",
        '"open',
        "﻿{}",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(
        spark, lambda value: json_values.parse_json_value(value).isNotNull(), expected
    )


def test_quoted_values_are_accepted_for_identifiers_but_not_counts_or_flags(spark):
    invalid = dict.fromkeys(
        ["1.0", "1e2", '"-5"', '" 5"', '"5\\n"', '"8a"', '""', "null", "[5]", "9" * 30]
    )
    assert_maps(
        spark,
        lambda value: json_values.parse_identifier(F.parse_json(value)),
        {"-5": -5, '"007"': 7} | invalid,
    )
    assert_maps(
        spark,
        lambda value: json_values.cast_json_field(F.parse_json(value), BIGINT),
        {"5": 5, '"5"': None} | invalid,
    )
    assert_maps(
        spark,
        lambda value: json_values.cast_json_field(F.parse_json(value), BOOLEAN),
        {"true": True, '"true"': None},
    )


def test_unescape_changes_only_non_ascii_characters(spark):
    unchanged = r'["\\u0142", ""\n", "\ud83d", 1.10]'
    assert_maps(
        spark,
        json_values.unescape_non_ascii,
        {r'"Łąka 😀"': '"Łąka 😀"', unchanged: unchanged},
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(JSON_VALUES, min_size=10, max_size=20))
def test_unescape_preserves_json_value(spark, values):
    unescaped = apply_to_values(
        spark, json_values.unescape_non_ascii, [json.dumps(value) for value in values]
    )
    assert all(
        json.loads(after) == json.loads(before) for before, after in unescaped.items()
    )


def test_extract_words(spark):
    expected = {"Bill on „Łąka” (paper 12)": ["bill", "on", "łąka", "paper"], None: []}
    assert_maps(spark, lambda _: text.extract_words("value"), expected)
