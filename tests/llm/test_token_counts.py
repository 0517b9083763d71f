import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from rollcall.llm import queries
from rollcall.llm.token_counts import WordPieceAutomaton, count_tokens
from rollcall.llm.vocabularies import read_word_pieces, resolve_vocabulary_path
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    load_sample_texts,
    with_conflicting_columns,
    words_of,
    write_documents,
)


def brute_force(word: str, pieces: set[str]) -> int:
    start, n_tokens = 0, 0
    while start < len(word):
        ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if "##" * bool(start) + word[start:end] in pieces
        ]
        if not ends:
            return 0
        start, n_tokens = max(ends), n_tokens + 1
    return n_tokens


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.from_regex("(##)?[abéè]{1,4}", fullmatch=True), max_size=40),
    st.sets(st.sampled_from(["a", "b", "é", "##a", "##b", "##é"]), min_size=4),
    st.lists(st.text("abéè", min_size=1, max_size=12), max_size=20),
)
def test_automaton_matches_greedy_tokenization(subword_pieces, char_pieces, words):
    automaton = WordPieceAutomaton(subword_pieces | char_pieces)
    assert [automaton.count(word.encode()) for word in words] == [
        brute_force(word, subword_pieces | char_pieces) for word in words
    ]


def test_single_failure_transition_emits_multiple_pieces():
    automaton = WordPieceAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        automaton.count(word)
        for word in (b"abcdz", b"abcdy", b"abcdx", b"abcd", b"##b")
    ] == [4, 3, 1, 0, 0]


def test_report_matches_tokenizers_library(spark, sample_dir, tmp_path):
    pieces = ["[UNK]", *read_word_pieces(resolve_vocabulary_path(queries.WORD_PIECES))]
    # The library would treat a word starting with "##" as a continuation, so use a different subword prefix.
    vocab = {
        ("\v" + piece[2:] if piece[:2] == "##" != piece else piece): i
        for i, piece in enumerate(pieces)
    }
    reference_tokenizer = WordPiece(
        vocab,
        unk_token="[UNK]",
        continuing_subword_prefix="\v",
        max_input_chars_per_word=1000,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "## ### #tag",
        *list(load_sample_texts(sample_dir).values())[:300],
    ]
    results = collect_by_doc_id(
        queries.token_counts(spark, write_documents(tmp_path, enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        token_ids = [
            token.id
            for word in words_of(text)
            for token in reference_tokenizer.tokenize(word)
        ]
        assert results[doc_id][1:] == (
            len(words_of(text)),
            len(token_ids),
            token_ids.count(0),
        ), doc_id


def test_handles_long_words_duplicate_rows_and_empty_input(spark):
    automaton = WordPieceAutomaton(["a", "##a", "##aaa", "##" + "a" * 500 + "b"])
    rows = [(1, "a" * 900_002), (None, "a b"), (None, "a b")]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), automaton
    )
    assert sorted_rows(counts_df, "n_words", "n_tokens", "n_unknown") == [
        (1, 300_002, 0),
        (2, 2, 1),
        (2, 2, 1),
    ]
    assert count_tokens(documents(spark, []), automaton).collect() == []


def test_resolves_and_reads_vocabulary_files(tmp_path, monkeypatch):
    (tmp_path / "vocab.txt").write_text("un\n##able\n")
    assert (
        WordPieceAutomaton(
            read_word_pieces(resolve_vocabulary_path("vocab.txt", str(tmp_path)))
        ).count(b"unable")
        == 2
    )
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path("vocab.txt")
