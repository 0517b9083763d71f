import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from rollcall.llm.queries import standard_codec
from rollcall.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    random_words,
    with_conflicting_columns,
    words_of,
    write_documents,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)
    clean = [
        (
            i,
            " ".join(random_words(rng, 80)),
            rng.choice(["xx", None]),
            ["a", "b", None][i % 3],
        )
        for i in range(30)
    ]
    unknown_language = [
        (40, None, "xx"),
        (41, ""),
        (42, "123 !!!", "xx", "a"),
        (43, "только другие буквы"),
    ]
    exact_duplicates = [(50, clean[0][1].replace("a", "A"), "xx", "a"), clean[5]]
    near_duplicates = [(51, clean[1][1] + " postscript", "xx", "b")]
    docs = with_conflicting_columns(
        documents(spark, clean + unknown_language + exact_duplicates + near_duplicates)
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())

    language_filtered, exact_deduplicated, near_deduplicated, mixed, encoded = results
    assert sorted(row.doc_id for row in language_filtered) == sorted(
        [*range(30), 5, 50, 51]
    )
    assert sorted(row.doc_id for row in exact_deduplicated) == [*range(1, 30), 50, 51]
    assert sorted(row.doc_id for row in near_deduplicated) == [*range(1, 30), 50]
    assert Counter(row.source for row in mixed for _ in words_of(row.text)) == {
        "a": 1500,
        "b": 600,
        None: 300,
    }
    assert all(
        row.n_chars == len(row.text) and row.epoch == row.SCORE == "extra"
        for row in mixed
    )
    decoded = standard_codec().decode(pa.array([row.token_ids for row in encoded]))
    assert sorted(decoded.to_pylist()) == sorted(row.text.encode() for row in mixed)
    assert all(row.is_lossless for row in encoded)


def test_unlabelled_corpus_keeps_documents_containing_letters(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, [(1, "word"), (2, "123"), (3, None)]), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_uses_small_arrow_batches_unless_session_overrides_size(spark):
    ((config_key, small_batch_size),) = (
        corpus_pipeline.SMALL_ARROW_BATCH_SETTINGS.items()
    )
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(config_key, "12345")
    for session in (default_session, tuned_session):
        assert (
            corpus_pipeline.tokenize(
                session, documents(session, [(1, "word " * 300_000)]), ""
            )
            .first()
            .is_lossless
        )
    assert (
        default_session.conf.get(config_key),
        tuned_session.conf.get(config_key),
    ) == (small_batch_size, "12345")


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
