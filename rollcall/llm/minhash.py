"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.chunks import to_list_array
from rollcall.llm.words import GOLDEN_GAMMA, ngram_hashes, mix64, split_words

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, buckets array<bigint>, signature array<bigint>"
# The low bits of an LSH bucket id hold its band index.
BAND_MASK = 0xFF

# Prune a pair only if its estimate is more than this many standard deviations below the threshold.
_SAFETY_FACTOR = 5.0
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash sketching and similarity settings for near-duplicate detection.

    Each text is represented as a set of 64-bit hashes of its ``shingle_words``-word shingles, with A-Z
    lowercased. A shorter text has a single shingle containing all its words. Two sets are similar if their
    Jaccard similarity is at least ``threshold_pct`` percent. With the default LSH bands, the probability
    that a pair shares no bucket is about 5e-6 at 75% similarity and 5e-8 at 80%.
    """

    shingle_words: int = 5
    threshold_pct: int = 75
    n_bands: int = 32
    band_size: int = 4
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.n_minima * self.bits % 64
            or self.n_bands > BAND_MASK
        ):
            raise ValueError(
                "a signature needs 1, 2, 4 or 8 bits per minimum, whole 64-bit words, and under 256 bands"
            )

    @property
    def n_minima(self) -> int:
        return self.n_bands * self.band_size

    @cached_property
    def least_estimate(self) -> float:
        """The estimated similarity below which a pair is very unlikely to meet the threshold."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold_pct / 100
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return self.threshold_pct / 100 - _SAFETY_FACTOR * stddev

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit integers."""
        counters = np.arange(1, self.n_minima + 1, dtype=np.uint64) + np.uint64(
            self.seed * self.n_minima
        )
        return mix64(counters * GOLDEN_GAMMA).astype(np.uint32) | 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each full text, or an empty array if it has no words."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start < self.shingle_words:
                sets.append(
                    ngram_hashes(hashes[start:end], end - start)
                    + np.uint64(end - start)
                )
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(
                    doc_shingles[
                        np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                    ]
                )
        return sets

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(self.n_minima, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
            np.minimum(
                min_hashes,
                np.multiply.outer(self._multipliers, batch).min(axis=1),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, texts: pa.Array) -> list:
        """Compute the ``SKETCH_SCHEMA`` columns. Band buckets use full min-hashes; signatures pack their low bits."""
        sets = self.shingle_sets(texts)
        min_hashes = mix64(
            np.array([self._minima(shingles) for shingles in sets], np.uint64)
        )
        buckets = np.zeros((len(sets), self.n_bands), np.uint64)
        for row in range(self.band_size):
            buckets = mix64(buckets + min_hashes[:, row :: self.band_size])
        buckets = buckets & ~np.uint64(BAND_MASK) | np.arange(
            self.n_bands, dtype=np.uint64
        )
        low_bits = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            len(sets), -1, 64 // self.bits
        )
        signatures = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        digests = [
            hashlib.sha256(shingles.tobytes()).digest()[:16] for shingles in sets
        ]
        return [
            [len(shingles) for shingles in sets],
            digests,
            _matrix_to_list_array(buckets),
            _matrix_to_list_array(signatures),
        ]

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity to each row of ``other_signatures``, correcting for b-bit collisions."""
        differences = (other_signatures ^ signature).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            differences |= differences >> 2**step
        lsb_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1 - np.bitwise_count(differences & lsb_mask).sum(axis=1) / self.n_minima
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def are_similar(
        self, shingles: np.ndarray, other_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the ``other_sets`` whose exact Jaccard similarity to ``shingles`` meets the threshold."""
        if not len(shingles):
            return np.zeros(len(other_sets), bool)
        sizes = np.array([len(other) for other in other_sets])
        flattened = np.concatenate(other_sets)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        n_shared = np.bincount(
            np.repeat(np.arange(len(other_sets)), sizes)[is_shared],
            minlength=len(other_sets),
        )
        return 100 * n_shared >= self.threshold_pct * (len(shingles) + sizes - n_shared)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        pa.array(matrix.view(np.int64).ravel()),
        np.arange(len(matrix) + 1) * matrix.shape[1],
    )
