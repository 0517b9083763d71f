import random
import unicodedata
import zlib
from collections import Counter

import pytest

from rollcall.llm import queries
from rollcall.llm.language import identify_language, learn_profiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_documents_df,
    get_executed_plan,
    random_words,
    with_conflicting_columns,
    write_documents,
)

ALPHABETS = {
    "aa": "aabcdeé",
    "bb": "dekkmnoö",
    "el": "αβγδε",
    "zh": "".join(map(chr, range(0x4E00, 0x5800))),
}


def make_labelled_rows(n: int = 40) -> list[tuple]:
    rng = random.Random(1)
    languages = [rng.choice(list(ALPHABETS)) for _ in range(n)]
    return [
        (i, " ".join(random_words(rng, 60, ALPHABETS[lang])).title(), lang)
        for i, lang in enumerate(languages)
    ]


def top_ngrams(texts: list, size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        letters = "".join(
            c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
            for c in text or ""
        )
        for word in map(" {} ".format, letters.split()):
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda gram: (-counts[gram], gram))[:size]


def brute_force(
    text: str | None, profiles: dict, size: int, penalty: int
) -> tuple[str, float]:
    if not any(character.isalpha() for character in text or ""):
        return "und", 0.0
    doc_grams = top_ngrams([text], size)
    distance, language = min(
        (
            sum(
                abs(rank - grams.index(gram)) if gram in grams else penalty
                for rank, gram in enumerate(doc_grams)
            ),
            language,
        )
        for language, grams in profiles.items()
    )
    return language, 1 - distance / (penalty * len(doc_grams))


def test_profiles_and_predictions_match_brute_force(spark):
    rows = make_labelled_rows()
    invalid_rows = [
        (100, "unlabelled zzz", None),
        (101, None, "aa"),
        (102, "123", "digits"),
    ]
    profiles = learn_profiles(
        with_conflicting_columns(documents(spark, rows + invalid_rows)), profile_size=80
    )
    assert profiles == {
        lang: top_ngrams([r[1] for r in rows if r[2] == lang], 80) for lang in ALPHABETS
    }

    # The long text switches language partway through, which a prefix-only classifier would miss.
    text_by_lang = {lang: text for _, text, lang in reversed(rows)}
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301",
        *(row[1] for row in rows),
        f"{text_by_lang['aa']} " * 100 + f"{text_by_lang['el']} " * 1000,
    ]
    results = collect_by_doc_id(
        identify_language(
            with_conflicting_columns(make_documents_df(spark, texts)),
            profiles,
            document_grams=50,
        )
    )
    for doc_id, text in enumerate(texts):
        language, score = brute_force(text, profiles, 50, 80)
        assert (results[doc_id].lang_pred, results[doc_id].score) == (
            language,
            pytest.approx(score),
        ), doc_id
    assert results[len(texts) - 1].lang_pred == "el"
    assert results[0]["a.b"] == "extra"


def test_handles_ties_unknown_scripts_and_duplicate_rows(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "ж")])
    results = identify_language(docs, {"second": ["a"], "first": ["a"]}).collect()
    assert [row.lang_pred for row in results] == ["first"] * 3
    assert [row.score > 0 for row in results] == [True, True, False]


def test_language_is_undetermined_without_labelled_rows(spark):
    assert learn_profiles(documents(spark, [])) == {}
    assert identify_language(make_documents_df(spark, ["word"]), {}).first()[-2:] == (
        "und",
        0.0,
    )
    assert identify_language(documents(spark, []), {"aa": ["a"]}).collect() == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_profiles(documents(spark, make_labelled_rows()), max_languages=2)


def test_filtering_result_does_not_shuffle_or_evaluate_udf_twice(spark):
    plan = get_executed_plan(
        identify_language(make_documents_df(spark, ["a"]), {"aa": ["a"]}).filter(
            "score > 0.5"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    rows = make_labelled_rows()
    held_out_ids = {row[0] for row in rows if zlib.crc32(str(row[0]).encode()) % 4 == 2}
    relabelled = [
        (doc_id, text, "wrong" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in rows
    ]
    results = collect_by_doc_id(
        queries.language_id(spark, write_documents(tmp_path, relabelled))
    )
    assert {doc_id for doc_id, row in results.items() if row.held_out} == held_out_ids
    assert [results[doc_id].lang_pred for doc_id, _, _ in rows] == [
        lang for _, _, lang in rows
    ]


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        queries.read_documents(spark, sample_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.95
    )
