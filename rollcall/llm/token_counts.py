"""Count greedy WordPiece tokens in linear time, without materializing them (Song et al., 2021).

Longest-match-first tokenization normally backtracks after every failed match. Here each node of the
vocabulary trie stores what to do on a mismatch: the number of pieces to pop, and a failure link to the
node for the remaining bytes. Every byte is therefore read once, and only a counter is updated.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.chunks import segment_sums, with_computed_columns
from rollcall.llm.columns import quoted_col, text_or_empty
from rollcall.llm.vocabularies import CONTINUATION_PREFIX
from rollcall.llm.words import split_words

# Trie roots for word-initial and continuation pieces, and the sentinel for a missing failure link.
_WORD_ROOT, _REST_ROOT, _DEAD_END = 0, 1, -1
# Larger than the default chunk size, because bigger chunks benefit more from deduplicating words.
_CHUNK_BYTES = 2**22


class WordPieceAutomaton:
    """A trie of pieces with ``failure`` links and counts of ``popped`` pieces. ``##`` marks a continuation."""

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[int, int]] = [{}, {}]
        terminals = {self._insert(piece) for piece in pieces if piece}
        self.failure = [_DEAD_END] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_WORD_ROOT, _REST_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                self.failure[node], self.popped[node] = (
                    (_REST_ROOT, 1) if node in terminals else self._link(parent, byte)
                )
                queue.append(node)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _REST_ROOT if is_continuation else _WORD_ROOT
        for byte in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ).encode():
            if byte not in self.children[node]:
                self.children[node][byte] = len(self.children)
                self.children.append({})
            node = self.children[node][byte]
        return node

    def _link(self, parent: int, byte: int) -> tuple[int, int]:
        """Compute the failure link and pop count of a non-terminal child node."""
        node = self.failure[parent]
        popped = self.popped[parent]
        while node != _DEAD_END and byte not in self.children[node]:
            node, popped = self.failure[node], popped + self.popped[node]
        return (
            (_DEAD_END, 0) if node == _DEAD_END else (self.children[node][byte], popped)
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, total = _WORD_ROOT, 0
        for byte in word:
            while byte not in children[node]:
                node, total = failure[node], total + popped[node]
                if node == _DEAD_END:
                    return 0
            node = children[node][byte]
        while node != _REST_ROOT:
            node, total = failure[node], total + popped[node]
            if node == _DEAD_END:
                return 0
        return total


def count_tokens(
    docs: DataFrame, automaton: WordPieceAutomaton, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` without a shuffle, replacing columns of those names.

    Text is split into words on ASCII whitespace, with no normalization or length limit. A word that
    cannot be tokenized counts as one unknown token. Null and empty texts get counts of 0, and duplicate
    rows are preserved. The automaton runs once per distinct word in a chunk.
    """

    def count_chunk_tokens(chunk: pa.RecordBatch) -> list:
        words = split_words(chunk["text"])
        encoded = words.strings().dictionary_encode()
        count_lookup = np.fromiter(
            map(automaton.count, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        piece_counts = count_lookup[encoded.indices.to_numpy()]
        n_unknown = segment_sums(piece_counts == 0, words.bounds)
        return [
            words.counts(),
            segment_sums(piece_counts, words.bounds) + n_unknown,
            n_unknown,
        ]

    inputs = {"text": text_or_empty(quoted_col(docs, text_column))}
    return with_computed_columns(
        docs,
        inputs,
        count_chunk_tokens,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
        _CHUNK_BYTES,
    )
