import random

import pytest

from rollcall.llm import queries, sql
from rollcall.llm.repeated_passages import Winnowing, remove_repeated_passages
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    random_words,
    with_conflicting_columns,
    words_of,
)


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids, expected = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(words_of(text)), doc_id))
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {
            position
            for start in starts
            for position in range(start, start + window_size)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for i, w in enumerate(words) if i not in removed],
            )
        )
    return sorted_rows(expected)


def run_passage_removal(spark, rows: list[tuple], winnowing: Winnowing) -> list[tuple]:
    cleaned_rows = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), winnowing
    ).collect()
    return sorted_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, words_of(row.kept_text))
            for row in cleaned_rows
        ]
    )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir), sql.REPEATED_PASSAGES, sample_dir
    )


@pytest.mark.parametrize(
    "winnowing", [Winnowing(12, 3), Winnowing(11, 11), Winnowing(13, 1)]
)
def test_two_word_vocabulary_with_recurring_seeds_matches_brute_force(spark, winnowing):
    rng = random.Random(9)
    ids = [None, None, *(rng.randrange(-30, 60) for _ in range(90))]
    rows = [
        (doc_id, " ".join(rng.choices("aé", k=rng.randrange(60)))) for doc_id in ids
    ]
    rows += rows[:10]
    assert run_passage_removal(spark, rows, winnowing) == brute_force(
        rows, winnowing.window
    )


def test_near_threshold_and_long_passages_match_brute_force(spark):
    rng = random.Random(10)
    passage = random_words(rng, 120)
    suffix = random_words(rng, 25)
    long_doc = random_words(rng, 45_000)
    word_lists = [
        passage,
        passage[3:52],
        passage[3:53],
        long_doc,
        long_doc[100:20_000] + ["edit"] + long_doc[20_000:],
    ]
    # The match between these documents extends past the end of the earliest document containing their anchors.
    word_lists += [
        random_words(rng, 9) + passage[-40:] + suffix + random_words(rng, 9)
        for _ in range(3)
    ]
    word_lists += [
        random_words(rng, 60) * 2,
        ["la"] * 300,
        ["x"] + ["la"] * 70,
        [word.upper() for word in passage],
    ]
    rows = list(
        enumerate(
            [
                *(rng.choice([" ", "\n\t"]).join(words) for words in word_lists),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    assert run_passage_removal(spark, rows, Winnowing()) == brute_force(rows, 50)


def test_handles_long_text_with_recurring_anchor(spark):
    text = "the same six words once again " * 40_000
    cleaned_df = remove_repeated_passages(
        documents(spark, [(1, text), (2, f"first {text}last")])
    )
    assert sorted_rows(cleaned_df, "doc_id", "n_removed", "kept_text") == [
        (1, 0, text),
        (2, 240_000, "first last"),
    ]


def test_repeated_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [
        (1, "a b c"),
        (2, "d e f"),
        (3, " x\n\ny a b c d  e f\tz  a b c\n"),
        (4, None),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), Winnowing(3, 2))
    last_rows = sorted_rows(cleaned_df, "doc_id", "repeats", "kept_text")[2:]
    assert last_rows == [(3, ((2, 8), (9, 12)), " x\n\ny z  "), (4, (), None)]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
