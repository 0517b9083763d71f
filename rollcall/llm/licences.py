"""Detect licence notices using a positional index of rare words.

The first pass computes the document frequency of each template word. Each template is then indexed by its
anchor: the required word with the highest inverse document frequency (IDF). The scan therefore only needs
to check anchor occurrences, with no loss of recall. At each occurrence, the template's remaining postings
are intersected with the document's by relative position, and its key phrases are verified.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollcall.llm.chunks import (
    lengths_to_offsets,
    to_list_array,
    map_chunks,
    with_computed_columns,
)
from rollcall.llm.columns import quoted_col, text_or_empty
from rollcall.llm.licence_templates import TEMPLATES, Template
from rollcall.llm.words import ALPHANUMERIC, Words, split_words

_NOTICE_FIELDS = "template int, label string, start bigint, end bigint, score double"
_OOV_WORD_ID = -1
_HIT_BATCH_SIZE = 4096


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _word_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words.strings(), vocabulary).fill_null(_OOV_WORD_ID).to_numpy()


class _Postings(NamedTuple):
    """A template's word ids and IDF values by position, key phrase ranges, and anchor position (``rarest``)."""

    word_ids: np.ndarray
    idf: np.ndarray
    phrases: list[tuple[int, int]]
    rarest: int


def _build_postings(
    template: Template, vocabulary: pa.Array, idf: np.ndarray
) -> _Postings:
    segments = _tokenize(pa.array(re.split(r"[\[\]]", template.wording)))
    phrases = list(zip(segments.bounds[1::2], segments.bounds[2::2]))
    required_positions = [pos for phrase in phrases for pos in range(*phrase)]
    if not required_positions:
        raise ValueError(
            f"the template has no key phrase in square brackets: {template.wording}"
        )
    word_ids = _word_ids(segments, vocabulary)
    return _Postings(
        word_ids,
        idf[word_ids],
        phrases,
        max(required_positions, key=lambda pos: idf[word_ids[pos]]),
    )


def _inverse_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word. An extra word id tracks the total document count."""
    vocab_size = len(vocabulary)

    def count_docs(chunk: pa.RecordBatch) -> list:
        words = _tokenize(chunk["text"])
        present = np.zeros((len(chunk), vocab_size + 1), bool)
        present[words.owners(), _word_ids(words, vocabulary)] = True
        present[:, vocab_size] = True
        counts = present.sum(axis=0)
        return [np.flatnonzero(counts), counts[counts > 0]]

    frequencies = np.zeros(vocab_size + 1)
    for word_id, total in (
        map_chunks(texts, count_docs, "word_id int, n bigint")
        .groupBy("word_id")
        .sum("n")
        .collect()
    ):
        frequencies[word_id] = total
    return np.log((frequencies[vocab_size] + 2) / (frequencies[:vocab_size] + 1))


class _Scanner(NamedTuple):
    """Scan a chunk of texts for licence notices. Holds the template index, which is serialized to every task."""

    vocabulary: pa.Array
    labels: pa.Array
    postings: list[_Postings]
    min_coverage: float
    slack: int

    def _verify(
        self,
        postings: _Postings,
        hits: np.ndarray,
        word_ids: np.ndarray,
        bounds: np.ndarray,
    ) -> list:
        """Return the document index, start, end and score of each notice matched around the anchor ``hits``."""
        doc_idx = np.searchsorted(bounds, hits, "right") - 1
        doc_start = bounds[doc_idx]
        doc_end = bounds[doc_idx + 1]
        start = hits - postings.rarest
        length = len(postings.word_ids)
        window_positions = start[:, None] + np.arange(-self.slack, length + self.slack)
        in_bounds = (window_positions >= doc_start[:, None]) & (
            window_positions < doc_end[:, None]
        )
        window_word_ids = np.where(
            in_bounds, word_ids.take(window_positions, mode="clip"), _OOV_WORD_ID
        )
        # Word match mask, indexed by (hit, offset, template position).
        matches = (
            np.lib.stride_tricks.sliding_window_view(window_word_ids, length, axis=1)
            == postings.word_ids
        )
        word_found = matches.any(axis=1)
        accepted = word_found.mean(axis=1) >= self.min_coverage
        for begin, end in postings.phrases:
            phrase_matches = matches[:, :, begin:end].all(axis=2)
            accepted &= (
                phrase_matches[:, self.slack]
                if begin <= postings.rarest < end
                else phrase_matches.any(axis=1)
            )
        score = (word_found @ postings.idf / postings.idf.sum()).round(9)
        columns = [
            doc_idx,
            np.maximum(start, doc_start) - doc_start,
            np.minimum(start + length, doc_end) - doc_start,
            score,
        ]
        return [values[accepted] for values in columns]

    def __call__(self, chunk: pa.RecordBatch) -> list:
        words = _tokenize(chunk["text"])
        word_ids = _word_ids(words, self.vocabulary)
        anchor_ids = [postings.word_ids[postings.rarest] for postings in self.postings]
        anchor_hits = np.flatnonzero(np.isin(word_ids, anchor_ids))
        results = [[np.zeros(0, np.int64)] * 5]
        for template_idx, (anchor_id, postings) in enumerate(
            zip(anchor_ids, self.postings)
        ):
            hits = anchor_hits[word_ids[anchor_hits] == anchor_id]
            for offset in range(0, len(hits), _HIT_BATCH_SIZE):
                notices = self._verify(
                    postings,
                    hits[offset : offset + _HIT_BATCH_SIZE],
                    word_ids,
                    words.bounds,
                )
                results.append([np.full(len(notices[0]), template_idx), *notices])
        template, doc_idx, start, end, score = map(np.concatenate, zip(*results))
        fields = {
            "template": template,
            "label": self.labels.take(template),
            "start": start,
            "end": end,
            "score": score,
        }
        notices = (
            pa.record_batch(fields)
            .to_struct_array()
            .take(np.lexsort((template, start, doc_idx)))
        )
        return [
            words.counts(),
            to_list_array(
                notices, lengths_to_offsets(np.bincount(doc_idx, minlength=len(chunk)))
            ),
        ]


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
    slack: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``n_words`` and ``notices`` columns without shuffling the text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match requires
    all of a template's key phrases verbatim, and at least ``min_coverage`` of its words within ``slack``
    positions of their expected position. Notices may overlap and are sorted by start. Each contains its
    ``template`` index in ``templates``, its ``label``, its ``start`` and exclusive ``end`` word offsets,
    and a ``score``: the matched fraction of the template's total IDF. Only the score depends on other
    documents. Null and empty texts have no words or notices. Duplicate rows are preserved.
    """
    text = text_or_empty(quoted_col(docs, text_column))
    labels, template_texts = (
        pa.array(values, pa.string()) for values in zip(*templates)
    )
    vocabulary = _tokenize(template_texts).strings().unique()
    idf = _inverse_document_frequencies(docs.select(text.alias("text")), vocabulary)
    postings = [_build_postings(template, vocabulary, idf) for template in templates]
    scanner = _Scanner(vocabulary, labels, postings, min_coverage, slack)
    return with_computed_columns(
        docs,
        {"text": text},
        scanner,
        f"n_words bigint, notices array<struct<{_NOTICE_FIELDS}>>",
    )
