"""Vectorized word splitting and hashing on Arrow UTF-8 buffers, without creating Python strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollcall.llm.chunks import lengths_to_offsets, expand_segments

# Lookup tables indexed by byte value: True if the byte is part of a word.
NOT_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])
ALPHANUMERIC = np.array(
    [bytes([value]).isalnum() or value >= 0x80 for value in range(256)]
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 where every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` word hashes by combining pairs of overlapping windows in log(n) steps."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        window_size += step
    return hashes


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Word spans for a batch of texts, indexed consecutively across the batch.

    Word i is ``data[starts[i]:ends[i]]``. Text t spans bytes ``offsets[t]:offsets[t + 1]`` and
    words ``bounds[t]:bounds[t + 1]``. ``in_word`` is a mask of the bytes that belong to words.
    """

    data: np.ndarray
    in_word: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunk = uint64_windows[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(chunk) + remaining.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunk(self.starts, lengths)
        word_idx, chunk_idx = expand_segments((lengths - 1) // 8)
        byte_offset = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunk(
                self.starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset
            ),
        )
        return hashes


def split_words(texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> Words:
    """Split each text into maximal runs of bytes flagged in ``is_word_byte``. Null texts yield no words."""
    data, offsets = to_bytes_and_offsets(texts)
    in_word = is_word_byte.take(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[:-1] & in_word[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return Words(data, in_word, offsets, starts, ends, np.searchsorted(starts, offsets))
