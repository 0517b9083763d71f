import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.chunks import ROW_BYTES, split_batch
from rollcall.llm.key_sets import KeySet
from rollcall.llm.words import ngram_hashes, split_words
from tests.comparing import sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, get_executed_plan, words_of
from tests.samples import make_df


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("ab\x00é \n\v", max_size=40)
        | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=8,
    )
)
def test_split_words_matches_regex_and_hashes_uniquely_identify_words(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@pytest.mark.parametrize("n", [1, 2, 5, 12])
def test_ngram_hashes_uniquely_identify_ngrams(n):
    values = np.random.default_rng(0).integers(1, 3, 5000).astype(np.uint64)
    ngrams = [tuple(values[start : start + n]) for start in range(len(values) - n + 1)]
    hashes = ngram_hashes(values, n).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_split_batch_limits_chunk_size_without_splitting_rows():
    texts = ["a" * 10, "b" * 5000, None, "c" * 10, "d" * 10]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batch(pa.record_batch({"text": texts}), 2 * ROW_BYTES + 20)
    ]
    assert chunks == [texts[:1], texts[1:2], texts[2:4], texts[4:]]


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_key_set_filters_same_rows_with_and_without_broadcast(
    spark, max_broadcast_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    matched_keys = [-65, -1, 0, 63, 64, 2**62]
    unmatched_keys = [None, -64, 1, 65, 2**62 + 1]
    df = make_df(
        session, "bits bigint", [(key,) for key in matched_keys + unmatched_keys]
    )
    keys_df = make_df(
        session, "id bigint", [(key,) for key in [*matched_keys, *matched_keys, None]]
    )
    key_set = KeySet(keys_df, max_broadcast_rows=max_broadcast_rows)
    assert sorted_rows(key_set.select(df, df["bits"])) == [
        (key,) for key in matched_keys
    ]
    assert sorted_rows(key_set.reject(df, df["bits"])) == [
        (key,) for key in unmatched_keys
    ]
    assert ("Broadcast" in get_executed_plan(key_set.select(df, df["bits"]))) == bool(
        max_broadcast_rows
    )
