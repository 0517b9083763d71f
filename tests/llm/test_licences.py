import random
import re

import pytest

from rollcall.llm import queries
from rollcall.llm.licence_templates import TEMPLATES, Template
from rollcall.llm.licences import scan_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    make_documents_df,
    load_sample_texts,
    with_conflicting_columns,
    write_documents,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(2)
    parts = [
        *PHRASES,
        "UNDER_the\nMIT-License",
        "CC BY",
        "nc",
        "cc",
        "under the",
        "mit license",
        "2.0",
        "écc by nc",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends with cc by",
        "nc starts this",
        "cc by nc " * 10_000,
        "word " * 100_000 + "CC-BY-NC",
    ]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(300)]
    texts += load_sample_texts(sample_dir).values()
    results = collect_by_doc_id(
        queries.licence_scan(spark, write_documents(tmp_path, enumerate(texts)))
    )
    assert len(results) == len(texts)
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        assert row[1:6] == brute_force(text), doc_id
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_each_template_matches_its_own_wording(spark):
    results = collect_by_doc_id(
        scan_licences(
            make_documents_df(
                spark, [f"before {template.wording} after" for template in TEMPLATES]
            )
        )
    )
    for index, template in enumerate(TEMPLATES):
        assert (index, template.label, 1, results[index].n_words - 1, 1.0) in results[
            index
        ].notices
        assert {notice.label for notice in results[index].notices} == {template.label}


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    templates = [
        Template("fair", "you may share this [Fair Terms] work under [edition 4] only")
    ]
    texts = [
        "You may freely share this Fair Terms work under the edition 4 only",
        "you may share this Fair Terms item under edition 4",
        "you may share this Fair Terms work under edition 5 only",
        "you may share this Fair and Terms work under edition 4 only",
        "Fair Terms edition 4",
        "you may share this Fair Terms work under one two three four five edition 4 only",
    ]
    results = collect_by_doc_id(
        scan_licences(
            with_conflicting_columns(make_documents_df(spark, texts)), templates
        )
    )
    assert [len(results[doc_id].notices) for doc_id in range(len(texts))] == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    assert results[0].notices[0].score == 1 > results[1].notices[0].score


def test_missing_rare_word_lowers_score_more_than_missing_common_word(spark):
    texts = ["x key phrase rare", "common key phrase x", *["common"] * 20]
    results = collect_by_doc_id(
        scan_licences(
            make_documents_df(spark, texts), [Template("t", "common [key phrase] rare")]
        )
    )
    assert results[0].notices[0].score > results[1].notices[0].score


def test_handles_empty_input_duplicate_rows_and_invalid_templates(spark):
    assert scan_licences(documents(spark, [])).collect() == []
    assert [
        len(row.notices)
        for row in scan_licences(documents(spark, [(None, "cc by nc")] * 2)).collect()
    ] == [1, 1]
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licences(documents(spark, []), [Template("t", "nothing is mandatory")])
