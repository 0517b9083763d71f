"""Byte-level byte-pair encoding (BPE) and decoding.

Texts are pre-tokenized into pieces with a regex, and each distinct piece in a chunk is encoded once. Pieces
are bucketed by length into padded matrices. Each iteration merges the leftmost lowest-rank pair in every row,
shrinks the matrix by one column, and looks up the two new adjacent pairs in a hash table.
"""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from rollcall.llm.chunks import (
    lengths_to_offsets,
    expand_segments,
    to_list_array,
    with_computed_columns,
)
from rollcall.llm.columns import quoted_col, text_or_empty
from rollcall.llm.words import GOLDEN_GAMMA, to_bytes_and_offsets

# The pre-tokenization regex published with the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
_PADDING = -1
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
# Larger than the default chunk size, because bigger chunks have more repeated pieces to deduplicate.
_CHUNK_BYTES = 2**21


class MergeTable:
    """Open-addressing hash table that maps token pairs to merge ranks, with vectorized lookup."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merge_ranks = np.array(merges, np.int64).reshape(-1, 3).T
        self.bits = (3 * len(merges) + 1).bit_length()
        self.keys = np.zeros(2**self.bits, np.uint64)
        self.merged = np.full(2**self.bits, _NO_MERGE, np.int32)
        for key, slot, rank in zip(*self._keys_and_slots(left, right), merge_ranks):
            while self.merged[slot] != _NO_MERGE:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.merged[slot] = key, rank

    def _keys_and_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).view(np.uint64).ravel()
        return keys, (keys * GOLDEN_GAMMA >> (64 - self.bits)).view(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum int32 if it has none (e.g. pairs with padding)."""
        keys, slots = self._keys_and_slots(left, right)
        ranks = self.merged[slots]
        pending = np.flatnonzero((ranks != _NO_MERGE) & (self.keys[slots] != keys))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) % len(self.keys)
            ranks[pending] = self.merged[next_slots]
            pending = pending[
                (ranks[pending] != _NO_MERGE) & (self.keys[next_slots] != keys[pending])
            ]
        return ranks.reshape(left.shape)


def _merge_rows(
    tokens: np.ndarray, merge_table: MergeTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges to each row, yielding row ids and tokens as rows finish. The last column must be padding."""
    row_ids = np.arange(len(tokens))
    ranks = merge_table.lookup(tokens[:, :-1], tokens[:, 1:])
    while len(row_ids):
        pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(pos)), pos]
        can_merge = min_ranks != _NO_MERGE
        if not can_merge.all():
            yield row_ids[~can_merge], tokens[~can_merge]
            row_ids, tokens, ranks, pos, min_ranks = (
                x[can_merge] for x in (row_ids, tokens, ranks, pos, min_ranks)
            )
        shift_mask = np.arange(ranks.shape[1]) > pos[:, None]
        tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        row = np.arange(len(pos))
        tokens[row, pos] = min_ranks
        for col in (pos, np.maximum(pos - 1, 0)):
            ranks[row, col] = merge_table.lookup(tokens[row, col], tokens[row, col + 1])


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a long piece using a heap, with the merge order of :func:`_merge_rows` but not its quadratic cost."""
    next_pos = list(range(1, len(piece) + 1))
    prev_pos = list(range(-1, len(piece)))
    candidates: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := next_pos[start]) < len(piece):
            if (rank := ranks.get(piece[start : next_pos[middle]])) is not None:
                heapq.heappush(candidates, (rank, start, middle, next_pos[middle]))

    for position in range(len(piece)):
        push_candidate(position)
    while candidates:
        _, start, middle, end = heapq.heappop(candidates)
        if next_pos[start] == middle and next_pos[middle] == end:
            next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
            push_candidate(prev_pos[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(next_pos) if end]


class BytePairCodec:
    """BPE encoder and decoder. Token ids equal their ranks, and the vocabulary must cover all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.pairs = MergeTable(ranks)
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        token_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)],
            pa.large_binary(),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = to_bytes_and_offsets(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A piece has at most one token per byte, so the output buffer can reuse the input byte offsets.
        encoded = np.full(len(data), _PADDING, np.int32)
        exact_match_ids = (
            pc.index_in(pieces, self.tokens).fill_null(_PADDING).to_numpy()
        )
        encoded[starts] = exact_match_ids
        bucket = np.where(
            exact_match_ids == _PADDING, np.searchsorted(_BUCKET_WIDTHS, lengths), -1
        )
        for index in np.unique(bucket[(bucket >= 0) & (bucket < len(_BUCKET_WIDTHS))]):
            bucket_starts = starts[bucket == index]
            bucket_lengths = lengths[bucket == index]
            matrix = np.full(
                (len(bucket_starts), bucket_lengths.max() + 1), _PADDING, np.int32
            )
            row, col = expand_segments(bucket_lengths)
            matrix[row, col] = self.byte_ids[data[bucket_starts[row] + col]]
            for row_ids, tokens in _merge_rows(matrix, self.pairs):
                row, col = np.nonzero(tokens != _PADDING)
                encoded[bucket_starts[row_ids[row]] + col] = tokens[row, col]
        for piece_index in np.flatnonzero(bucket == len(_BUCKET_WIDTHS)):
            ids = _merge_long_piece(pieces[piece_index].as_py(), self.ranks)
            encoded[starts[piece_index] : starts[piece_index] + len(ids)] = ids
        is_token = encoded != _PADDING
        return to_list_array(
            pa.array(encoded[is_token]), lengths_to_offsets(is_token)[offsets]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. ``texts`` must not contain nulls."""
        split_texts = (
            self.pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        pieces = pa.array(split_texts, pa.list_(pa.large_binary()), size=len(texts))
        dict_encoded = pieces.flatten().dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[pieces.offsets.to_numpy()]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(_PADDING).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        decoded = pc.binary_join(
            to_list_array(tokens, offsets), pa.scalar(b"", pa.large_binary())
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


def encode(
    docs: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``token_ids`` column, without truncating texts or shuffling.

    No special tokens are added. Null and empty texts produce empty arrays, and duplicate rows are preserved.
    """
    inputs = {"text": text_or_empty(quoted_col(docs, text_column))}
    schema = "token_ids array<int>"
    return with_computed_columns(
        docs, inputs, lambda chunk: [codec.encode(chunk["text"])], schema, _CHUNK_BYTES
    )


def decode(
    df: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column, which is null for null or unknown ids.

    The column is binary because a partial token sequence may end in the middle of a multi-byte character.
    """
    inputs = {"ids": quoted_col(df, ids_column).cast("array<bigint>")}
    return with_computed_columns(
        df, inputs, lambda chunk: [codec.decode(chunk["ids"])], "decoded binary"
    )


def round_trip(
    docs: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode`, using one Python worker instead of two."""

    def encode_and_decode(chunk: pa.RecordBatch) -> list:
        ids = codec.encode(chunk["text"])
        return [ids, codec.decode(ids)]

    inputs = {"text": text_or_empty(quoted_col(docs, text_column))}
    return with_computed_columns(
        docs,
        inputs,
        encode_and_decode,
        "token_ids array<int>, decoded binary",
        _CHUNK_BYTES,
    )
