"""Tests for PII detection. All addresses and numbers are synthetic or published example values."""

import random
import re

from rollcall.llm import queries
from rollcall.llm.personal_data import find_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_documents_df,
    get_executed_plan,
    load_sample_texts,
    sha256,
    with_conflicting_columns,
    write_documents,
)

CARD_NUMBER = "4111111111111111"


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text: str | None) -> list[str]:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(spans)]


def detect_spans(spark, texts: list[str]) -> list[list[tuple]]:
    results = collect_by_doc_id(
        find_personal_data(with_conflicting_columns(make_documents_df(spark, texts)))
    )
    return [
        [(s.kind, text[s.start : s.end], s.score) for s in results[i].spans]
        for i, text in enumerate(texts)
    ]


def test_base_spans_match_reference_patterns(spark, sample_dir, tmp_path):
    rng = random.Random(11)
    parts = [
        CARD_NUMBER,
        "4111-1111 1111-1111",
        "a@b.c",
        "1.2.3.4",
        "0255.0.0.256",
        "+1 (202) 555-0100",
    ]
    parts += "😀019.. -+@_a\n"
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    texts += ["0" * 30 + "1.2.3.4", "9" * 400 + ".1.1.1", "+378282246310005"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1500)]
    texts += ["é 10.0.0.1, a@b.c;" * 700, *load_sample_texts(sample_dir).values()]
    report_df = queries.personal_data(
        spark, write_documents(tmp_path, enumerate(texts))
    )
    assert not re.search("Python|Exchange", get_executed_plan(report_df))
    results = collect_by_doc_id(report_df)
    for doc_id, text in enumerate(texts):
        spans = brute_force(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        assert results[doc_id][1:6] == (*counts, sha256(",".join(spans))), text
        assert [
            span
            for span in results[doc_id].spans.split(",")
            if span.split(":")[0] in REFERENCE_RULES
        ] == spans


def test_validates_iban_and_card_checksums(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32 NOW",
        "DE89370400440532013000.",
        "DE88370400440532013000",
        CARD_NUMBER[:-1] + "2",
    ]
    assert detect_spans(
        spark, [*texts, f"{CARD_NUMBER} 5555555555554444 4111111111111112"]
    ) == [
        [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        [("iban", "DE89370400440532013000", 0.8)],
        [],
        [],
        [("card_in_list", CARD_NUMBER, 0.6), ("card_in_list", "5555555555554444", 0.6)],
    ]


def test_context_words_adjust_score(spark):
    texts = [
        f"VISA: {CARD_NUMBER}",
        f"{CARD_NUMBER} is the order",
        f"discard {CARD_NUMBER}",
        f"card{' ' * 41}{CARD_NUMBER}",
        "version 1.2.3.4",
    ]
    texts += [
        "SSN 123-45-6789",
        "123-45-6789",
        "SSN 666-45-6789",
        "Téléphone (202) 555-0100",
        "202-555-0100",
    ]
    scores = [
        [score for _, _, score in spans]
        for spans in detect_spans(spark, [*texts, "call +1 (202) 555-0100"])
    ]
    assert scores == [
        [1.0],
        [0.6],
        [0.8],
        [0.8],
        [0.5],
        [0.6],
        [],
        [],
        [0.6],
        [],
        [0.9],
    ]


def test_long_runs_and_many_spans_take_linear_time(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "+1" + "-" * 500_000,
    ]
    counts = [len(spans) for spans in detect_spans(spark, [*texts, "é a@b.c" * 30_000])]
    assert counts == [0, 0, 0, 1, 0, 30_000]


def test_handles_empty_input_and_duplicate_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    assert [
        len(row.spans)
        for row in find_personal_data(
            documents(spark, [(None, CARD_NUMBER)] * 2)
        ).collect()
    ] == [1, 1]
