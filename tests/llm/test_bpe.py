import random
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import bpe, queries
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    load_sample_texts,
    sha256,
    with_conflicting_columns,
    write_documents,
)
from tests.samples import make_df


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return queries.standard_codec()


@pytest.fixture(scope="module")
def library(codec) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=codec.ranks,
        special_tokens={},
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("ab 's\n\x1c\x85é1!"), min_size=1, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_assigned_code_points(codec, library):
    # Whether a very recent code point is a letter depends on the Unicode version of each regex engine.
    code_points = [
        cp for cp in range(0x34000) if unicodedata.category(chr(cp)) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[start : start + 64])
        for start in range(0, len(code_points), 64)
    ]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, token_ids in zip(texts, actual)
        if token_ids != library.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("length", [2, 3, 5, 64, 65, 1024, 1025, 6000])
def test_merge_ties_and_long_pieces_match_tiktoken_at_length_boundaries(
    codec, library, length
):
    random_text = "".join(random.Random(6).choices("aeinst", k=length))
    texts = ["a" * length, " " * length, ("ab" * length)[:length], random_text]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_piece_in_vocabulary_is_encoded_without_intermediate_merges():
    ranks = {bytes([value]): value for value in range(256)} | {b"abc": 256}
    assert bpe.BytePairCodec(ranks).encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [256],
        [97, 98, 99, 100],
    ]


def test_round_trip_report_matches_tiktoken(spark, sample_dir, tmp_path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "Many words, again. " * 150_000,
        *load_sample_texts(sample_dir).values(),
    ]
    actual = collect_by_doc_id(
        queries.byte_pair_round_trip(spark, write_documents(tmp_path, enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        token_ids = library.encode_ordinary(text or "")
        assert actual[doc_id][1:] == (
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text or ""),
        )


def test_separate_encode_and_decode_steps_round_trip(spark, codec):
    rows = [
        (None, "twice"),
        (None, "twice"),
        (1, "a" * 200_000),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    decoded_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, rows)), codec), codec
    )
    assert sorted_rows(decoded_df, "doc_id", "decoded") == sorted_rows(
        [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )
    assert bpe.round_trip(documents(spark, []), codec).collect() == []


def test_null_and_unknown_ids_decode_to_null(spark, codec):
    token_id_lists = [None, [], [codec.ranks[b"\xc3"]], [0, None], [-1], [2**31 - 1]]
    decoded_df = bpe.decode(
        make_df(
            spark,
            "token_ids array<int>",
            [(token_ids,) for token_ids in token_id_lists],
        ),
        codec,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        b"\xc3",
        None,
        None,
        None,
    ]
