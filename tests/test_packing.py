"""Tests that packing member IDs into bitmaps is lossless apart from deduplication."""

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.operators.packing import (
    count_set_bits,
    pack_bitmaps,
    split_by_member_attributes,
    unpack_bitmaps,
    unpack_with_members,
)
from tests.comparing import assert_same_rows
from tests.samples import make_df

BALLOTS_SCHEMA = "term bigint, vote string, mp_id bigint"
ID_STRATEGY = st.integers(-70, 140) | st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.just(1), st.sampled_from(["YES", "", None]), ID_STRATEGY),
        min_size=1,
    )
)
@example([(1, None, mp_id) for mp_id in (-(2**63), -64, -1, 0, 63, 64, 2**63 - 1)])
def test_pack_unpack_round_trip_returns_distinct_rows(spark, rows):
    packed = pack_bitmaps(make_df(spark, BALLOTS_SCHEMA, rows * 2))
    assert_same_rows(unpack_bitmaps(packed), set(rows))
    assert packed.agg(count_set_bits()).first()[0] == len(set(rows))


def test_unmatched_ballots_are_kept_with_null_member_attributes(spark):
    packed = pack_bitmaps(
        make_df(
            spark,
            BALLOTS_SCHEMA,
            [(1, "YES", 63), (1, "YES", 5), (1, "NO", 64), (2, "NO", 63)],
        )
    )
    members = make_df(
        spark,
        "term bigint, mp_id bigint, name string",
        [(1, 63, "Ewa"), (1, 63, "Ewa"), (1, 7, "Jan")],
    )
    expected = [
        (1, "YES", 63, "Ewa"),
        (1, "YES", 5, None),
        (1, "NO", 64, None),
        (2, "NO", 63, None),
    ]
    voting_key_cols = dict.fromkeys(["sitting", "vote_id"], F.lit(1))
    assert_same_rows(
        unpack_with_members(packed.withColumns(voting_key_cols), members).drop(
            *voting_key_cols
        ),
        expected,
    )


def test_split_by_member_attributes_drops_unmatched_members(spark):
    packed = pack_bitmaps(
        make_df(spark, BALLOTS_SCHEMA, [(1, "YES", mp_id) for mp_id in (1, 2, 3, 70)])
    )
    member_rows = [(1, 1, "A"), (1, 2, "B"), (1, 9, "C"), (2, 3, "A")]
    members = make_df(spark, "term bigint, mp_id bigint, club string", member_rows)
    assert_same_rows(
        unpack_bitmaps(split_by_member_attributes(packed, members)),
        [(1, "YES", "A", 1), (1, "YES", "B", 2)],
    )
