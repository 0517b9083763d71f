import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import queries, sql
from rollcall.llm.minhash import MinHash
from rollcall.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    documents,
    make_documents_df,
    random_words,
    with_conflicting_columns,
    words_of,
)


def shingles_of(text: str | None) -> set[tuple]:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(texts: list) -> list[tuple]:
    shingles, labels = list(map(shingles_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def make_adversarial_texts() -> list:
    """Return shuffled texts whose duplicate groups cannot be found by comparing only against each bucket's leader."""
    rng = random.Random(7)
    original, passage, chain, borderline, long_doc = (
        random_words(rng, n) for n in (100, 60, 400, 104, 60_000)
    )

    def make_edited_copy(n_edits: int) -> list[str]:
        positions = rng.sample(range(len(original)), n_edits)
        return [
            random_words(rng, 1)[0] if position in positions else word
            for position, word in enumerate(original)
        ]

    word_lists = [original, *(make_edited_copy(rng.randint(1, 5)) for _ in range(80))]
    for suffix in (random_words(rng, 14) for _ in range(40)):
        word_lists += [passage + suffix, passage + suffix[:-1]][: rng.randint(1, 2)]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 12)]
    word_lists += [
        borderline,
        borderline[:79],
        borderline[-78:],
        long_doc,
        long_doc[2000:],
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["Copy of one short TEXT here"] * 30
    )
    texts += ["a b", "A\nB", "b a", "a " * 4, "a " * 5, "a " * 50, "É", "é"]
    return rng.sample(texts, len(texts))


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir), sql.NEAR_DUPLICATES, sample_dir
    )


@pytest.mark.parametrize(
    "task_sizes", [{}, {"block_weight": 8000, "max_links_in_task": 5}]
)
def test_adversarial_groups_match_brute_force_regardless_of_task_size(
    spark, task_sizes
):
    texts = make_adversarial_texts()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, texts)), **task_sizes
    )
    assert sorted_rows(groups_df) == brute_force(texts)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, "b"),
        (3, "b"),
        (None, "a"),
        (None, "a"),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (1,),
        (4,),
        (5,),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shift, similarity", [(0, 1.0), (10, 0.75), (70, 0.0)])
def test_jaccard_estimates_are_unbiased(bits, shift, similarity):
    rng = random.Random(8)
    minhash = MinHash(bits=bits)
    word_lists = [random_words(rng, 150) for _ in range(150)]
    texts = [
        " ".join(words[start : start + 74])
        for words in word_lists
        for start in (0, shift)
    ]
    signatures = np.array(minhash.sketch(pa.array(texts))[-1].to_pylist())
    assert signatures.shape[1] * 64 == minhash.n_minima * bits
    estimates = [
        minhash.estimate(left, right[None])[0]
        for left, right in zip(signatures[::2], signatures[1::2])
    ]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.025)
