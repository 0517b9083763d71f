import random
from collections import Counter
from itertools import cycle

import pytest

from rollcall.llm import queries
from rollcall.llm.mixing import MixConfig, fixed_weights, mix_sources, plan_mix
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    random_words,
    with_conflicting_columns,
    words_of,
)


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(5)
    sources = (
        ["big"] * 200
        + ["B"] * 3
        + ["a"] * 12
        + ["é"] * 30
        + ["\uffee"] * 6
        + ["😀"] * 20
        + [None] * 15
    )
    texts = [
        (" \n".join(random_words(rng, rng.randint(1, 40))), source)
        for source in sources
    ]
    texts += [(text, "big") for text in [*EDGE_CASE_TEXTS, "long " * 3000]] + [
        (None, "wordless"),
        (" ", "wordless"),
    ]
    return [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)]


def expected_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            w for source, w in weights.items() if source not in capped
        )
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if s not in capped and weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return {
                source: capped.get(source, weight * scale)
                for source, weight in weights.items()
            }
        capped |= over_cap


def assert_meets_targets(plan: list) -> None:
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += bool(row.size and row.taken % row.size)
    targets = expected_targets(sizes)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        assert (
            abs(row.taken - row.size * row.target / max(row.source_size, 1)) <= row.size
        )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_docs.values()) <= 1


def test_report_meets_source_targets(spark, sample_dir):
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect())


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark):
    rows = make_skewed_rows()
    plan = collect_by_doc_id(
        plan_mix(with_conflicting_columns(documents(spark, rows)), queries.STANDARD_MIX)
    )
    assert [plan[doc_id].size for doc_id, *_ in rows] == [
        len(words_of(row[1])) for row in rows
    ]
    assert_meets_targets(list(plan.values()))

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 13)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    mixed_df = mix_sources(
        with_conflicting_columns(documents(session, rows[::-1])), queries.STANDARD_MIX
    )
    assert "hashpartitioning" not in get_executed_plan(mixed_df)
    sampled_words = Counter()
    for row in mixed_df.collect():
        assert (
            rows[row.doc_id][1].startswith(row.text)
            and row["c`d"] == row["size"] == "extra"
        )
        sampled_words[row.doc_id] += len(words_of(row.text))
    assert sampled_words == Counter({doc_id: row.taken for doc_id, row in plan.items()})


def test_fixed_weights_upsample_short_text_and_truncate_long_text(spark):
    rows = [
        (1, " one  two\tthree ", None, None),
        (2, "w " * 100_000, None, "web"),
        (3, "spam", None, "other"),
    ]
    config = MixConfig(fixed_weights({None: 8, "web": 49_994}), share=0.5)
    mixed_rows = sorted_rows(
        mix_sources(documents(spark, rows), config), "doc_id", "epoch", "text"
    )
    assert mixed_rows == [
        (1, 0, rows[0][1]),
        (1, 1, rows[0][1]),
        (1, 2, " one  two"),
        (2, 0, " ".join("w" * 49_994)),
    ]


def test_duplicate_rows_with_null_ids_are_sampled_equally(spark):
    docs = documents(spark, [(None, "a b c d", None, "web")] * 3)
    assert (
        sorted_rows(
            plan_mix(docs, MixConfig(fixed_weights({"web": 1}), share=0.5)), "taken"
        )
        == [(2,)] * 3
    )


def test_handles_empty_input(spark):
    assert plan_mix(documents(spark, []), queries.STANDARD_MIX).collect() == []
