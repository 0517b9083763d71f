"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists character n-grams by descending frequency, with ties broken by code point. N-grams of one
to three characters are extracted from lowercased words, each padded with a space on both sides. A document
is assigned the language whose profile has the smallest out-of-place distance to its most frequent n-grams.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.chunks import (
    lengths_to_offsets,
    expand_segments,
    map_chunks,
    with_computed_columns,
)
from rollcall.llm.columns import quoted_col, text_or_empty
from rollcall.operators.skew import top_k_per_group

UNDETERMINED = "und"

# Each n-gram is packed into one integer as three code points; shorter n-grams are right-padded with zeros.
_SHIFTS = (42, 21, 0)
_CODE_POINT_MASK = 2**21 - 1
_SPACE = ord(" ")

Profiles = Mapping[str, Sequence[str]]


class _NgramCounts(NamedTuple):
    """N-gram counts sorted by group id (``owner``) and n-gram, plus a ``has_letter`` flag per text."""

    owner: np.ndarray
    gram: np.ndarray
    count: np.ndarray
    has_letter: np.ndarray


def _encode_ngram(ngram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(ngram, _SHIFTS))


def _decode_ngram(code: int) -> str:
    return "".join(chr(code >> shift & _CODE_POINT_MASK) for shift in _SHIFTS).rstrip(
        "\0"
    )


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> _NgramCounts:
    """Count n-grams over the full texts, aggregated by each text's group id."""
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)

    # Map the observed characters to dense ids so a group id and an n-gram fit in one compact sort key.
    observed = np.flatnonzero(np.bincount(code_points))
    categories = np.array([unicodedata.category(chr(cp))[0] for cp in observed])
    normalized = np.where(
        np.isin(categories, ["L", "M"]),
        [ord(chr(cp).lower()[0]) for cp in observed],
        _SPACE,
    )
    alphabet = np.unique(np.append(normalized, 0))
    base = len(alphabet)
    key_type = np.int32 if (int(group_ids.max()) + 1) * base**3 < 2**31 else np.int64
    symbol_lookup = np.zeros(observed[-1] + 1, key_type)
    is_letter = np.zeros(observed[-1] + 1, bool)
    symbol_lookup[observed], is_letter[observed] = (
        np.searchsorted(alphabet, normalized),
        categories == "L",
    )

    symbols = symbol_lookup.take(code_points)
    in_word = symbols != symbol_lookup[_SPACE]
    unigrams = (
        np.repeat(group_ids.astype(key_type), lengths) * base + symbols
    ) * base**2
    bigrams = unigrams[:-1] + symbols[1:] * base
    trigrams = bigrams[:-1] + symbols[2:]
    ngram_keys = [
        unigrams[in_word],
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
    ]
    keys, counts = np.unique(np.concatenate(ngram_keys), return_counts=True)
    ngrams = sum(
        alphabet[keys // base**power % base] << shift
        for power, shift in zip((2, 1, 0), _SHIFTS)
    )
    has_letter = np.logical_or.reduceat(
        is_letter.take(code_points), lengths_to_offsets(lengths)[:-1]
    )
    return _NgramCounts((keys // base**3).astype(np.int64), ngrams, counts, has_letter)


def learn_profiles(
    docs: DataFrame,
    profile_size: int = 1000,
    max_languages: int = 1000,
    text_column: str = "text",
    label_column: str = "lang",
) -> dict[str, list[str]]:
    """Return the ``profile_size`` most frequent n-grams per language, counted over the full texts.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time. Empty input
    yields no profiles. To bound the model size, more than ``max_languages`` labels raise ``ValueError``.
    """

    def count_chunk_ngrams(chunk: pa.RecordBatch) -> list:
        languages = chunk["lang"].dictionary_encode()
        counts = _count_ngrams(chunk["text"], languages.indices.to_numpy())
        return [languages.dictionary.take(counts.owner), counts.gram, counts.count]

    label = quoted_col(docs, label_column).cast("string")
    text = text_or_empty(quoted_col(docs, text_column))
    labelled = docs.select(label.alias("lang"), text.alias("text")).dropna(
        subset="lang"
    )
    counts = map_chunks(
        labelled,
        count_chunk_ngrams,
        "lang string, gram bigint, n bigint",
        max_bytes=2**20,
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top_ngrams = top_k_per_group(totals, ["lang"], [F.desc("n"), "gram"], profile_size)
    ranked_ngrams = F.sort_array(F.collect_list(F.struct("position", "gram")))["gram"]
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(profiles) > max_languages:
        raise ValueError(f"{label_column} holds more than {max_languages} languages")
    return {
        language: [_decode_ngram(code) for code in codes]
        for language, codes in profiles
    }


class _Classifier:
    """Classify texts using a rank matrix with one row per language and one column per known n-gram."""

    def __init__(self, profiles: Profiles, document_grams: int):
        self.languages = sorted(profiles)
        self.document_grams = document_grams
        self.penalty = max([document_grams, *map(len, profiles.values())])
        codes = [
            [_encode_ngram(ngram) for ngram in profiles[language]]
            for language in self.languages
        ]
        # Code 0 is not a valid n-gram; its column is reserved for out-of-vocabulary n-grams.
        self.grams = np.array(sorted({0}.union(*codes)))
        self.ranks = np.full(
            (len(codes), len(self.grams)),
            2 * self.penalty,
            np.min_scalar_type(2 * self.penalty),
        )
        for ranks, profile_codes in zip(self.ranks, codes):
            ranks[np.searchsorted(self.grams, profile_codes)] = np.arange(
                len(profile_codes)
            )

    def __call__(self, chunk: pa.RecordBatch) -> list:
        n = len(chunk)
        if not self.languages:
            return [[UNDETERMINED] * n, np.zeros(n)]
        counts = _count_ngrams(chunk["text"], np.arange(n))
        frequency_order = np.argsort((counts.owner << 32) - counts.count, kind="stable")
        doc_idx, rank = expand_segments(np.bincount(counts.owner, minlength=n))
        in_top_k = rank < self.document_grams
        doc_idx, rank, ngrams = (
            doc_idx[in_top_k],
            rank[in_top_k],
            counts.gram[frequency_order[in_top_k]],
        )
        vocab_idx = np.searchsorted(self.grams, ngrams, "right") - 1
        vocab_idx[self.grams[vocab_idx] != ngrams] = 0
        distances = np.array(
            [
                np.bincount(
                    doc_idx, np.abs(ranks[vocab_idx] - rank).clip(max=self.penalty), n
                )
                for ranks in self.ranks
            ]
        )
        max_distance = self.penalty * np.bincount(doc_idx, minlength=n).clip(min=1)
        language_idx = np.where(
            counts.has_letter, distances.argmin(axis=0), len(self.languages)
        )
        score = np.where(
            counts.has_letter, 1 - distances.min(axis=0) / max_distance, 0.0
        )
        return [pa.array([*self.languages, UNDETERMINED]).take(language_idx), score]


def identify_language(
    docs: DataFrame,
    profiles: Profiles,
    document_grams: int = 300,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns without a shuffle.

    Compares the ``document_grams`` most frequent n-grams of the full text with each profile. The score is
    1 minus the out-of-place distance normalized by its maximum, so it is 0 if no n-gram is in any profile.
    Ties are broken by ascending language name. The result is ``und`` with score 0 if the text is null or
    has no letters, or if ``profiles`` is empty. Duplicate rows are preserved.
    """
    inputs = {"text": text_or_empty(quoted_col(docs, text_column))}
    return with_computed_columns(
        docs,
        inputs,
        _Classifier(profiles, document_grams),
        "lang_pred string, score double",
    )
