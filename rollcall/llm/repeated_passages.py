"""Remove passages that already appear in an earlier document, using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects one anchor per window of words: the n-gram with the
lowest hash. Identical windows have identical anchors, and about one word in sixteen starts an anchor.
Documents are joined on their anchors, pairing each occurrence only with the earliest. These seed matches
are extended in both directions, and those at least one window long are repeats.

A window around a seed that differs from the earliest occurrence may still match a later one. Such windows
are joined with each other as full-length seeds, so no match is missed and no all-pairs join is needed.
Words and windows are compared by their 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.chunks import (
    lengths_to_offsets,
    expand_segments,
    to_list_array,
    map_chunks,
    segment_sums,
    with_computed_columns,
)
from rollcall.llm.columns import quoted_col, columns_except
from rollcall.llm.key_sets import KeySet
from rollcall.llm.words import Words, to_binary_array, ngram_hashes, split_words
from rollcall.operators.skew import join_aggregate
from rollcall.sources.scratch import Stage, materialize, staging

# The version is a hash of the text, which distinguishes rows that share an id.
_TEXT_KEY = ["doc_id", "version"]
_PAGE_KEY = [*_TEXT_KEY, "page"]
_SOURCE_PAGE_KEY = ["source_id", "source_version", "source_page"]
_PAGE_SCHEMA = "doc_id bigint, version int, page bigint, text binary"
_ANCHOR_SCHEMA = "anchor bigint, doc_id bigint, version int, position int, from_byte int, to_byte int"
_MATCH_SCHEMA = (
    "doc_id bigint, version int, start int, end int, anchor bigint, window bigint"
)
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, repeats array<struct<start: int, end: int>>, kept_text string"

# Seeds are joined with pages of this many words plus a margin, to avoid copying a long text once per seed.
_PAGE_WORDS = 1024
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Winnowing:
    """Finds repeats of at least ``window`` words, using anchors of ``seed`` words."""

    window: int = 50
    seed: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.window:
            raise ValueError(
                "a seed needs at least one word, and at most as many as a window"
            )

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend to either side of its anchor."""
        return self.window - self.seed

    def choose(
        self, words: Words, seed_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of each window and of its anchor, the leftmost minimum-hash seed."""
        minima = seed_hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        row_idx, position = expand_segments(
            np.maximum(words.counts() - self.window + 1, 0)
        )
        windows = words.bounds[row_idx] + position
        return windows, (minima[windows] & _LOW_32_BITS_MASK).astype(np.int64)

    def _bytes_around(
        self, words: Words, row_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the byte ranges of ``words.data`` covered by windows around the anchors ``first`` to ``last``."""
        start = words.starts[np.maximum(first - self.reach, words.bounds[row_idx])]
        return np.array(
            [
                start,
                words.ends[
                    np.minimum(last + self.window, words.bounds[row_idx + 1]) - 1
                ],
            ]
        )

    def pages(self, chunk: pa.RecordBatch) -> list:
        """Split each text into overlapping pages, so that every window lies within its anchor's page."""
        words = split_words(chunk["text"])
        row_idx, page = expand_segments(-(words.counts() // -_PAGE_WORDS))
        first_word = words.bounds[row_idx] + page * _PAGE_WORDS
        ranges = self._bytes_around(
            words, row_idx, first_word, first_word + _PAGE_WORDS - 1
        ).T
        return [
            *(chunk[name].take(row_idx) for name in _TEXT_KEY),
            page,
            [words.data[a:b].tobytes() for a, b in ranges],
        ]

    def anchors(self, chunk: pa.RecordBatch) -> list:
        """Return each text's anchors, with the page-relative byte range that each anchor's windows can cover."""
        words = split_words(chunk["text"])
        seed_hashes = ngram_hashes(words.hashes(), self.seed)
        _, window_anchors = self.choose(words, seed_hashes)
        starts = window_anchors[np.diff(window_anchors, prepend=-1) > 0]
        row_idx = np.searchsorted(words.bounds, starts, "right") - 1
        position = starts - words.bounds[row_idx]
        page_start, _ = self._bytes_around(
            words, row_idx, starts - position % _PAGE_WORDS, starts
        )
        ranges = self._bytes_around(words, row_idx, starts, starts) - page_start
        return [
            seed_hashes[starts].view(np.int64),
            *(chunk[name].take(row_idx) for name in _TEXT_KEY),
            position,
            *ranges,
        ]

    def extend(self, chunk: pa.RecordBatch) -> list:
        """Extend each excerpt's seeds. Return matches of at least ``window`` words, and hashed unmatched windows."""
        target = split_words(chunk["excerpt"])
        source = split_words(chunk["source_excerpt"])
        hashes = target.hashes()
        word_row = target.owners()
        first_seed = chunk["first_seed"].to_numpy()
        shift = chunk["shift"].to_numpy()
        # Offset that converts a word's index in this chunk to its position in its document.
        offset = np.maximum(first_seed - self.reach, 0) - target.bounds[:-1]
        source_idx = (
            np.arange(len(hashes))
            + (offset - shift - np.maximum(first_seed - shift - self.reach, 0))[
                word_row
            ]
        )
        is_match = (source_idx >= 0) & (source_idx < source.counts()[word_row])
        is_match[is_match] = (
            hashes[is_match]
            == source.hashes()[(source.bounds[word_row] + source_idx)[is_match]]
        )

        seed_row, _ = expand_segments(pc.list_value_length(chunk["seeds"]).to_numpy())
        seeds = chunk["seeds"].flatten().to_numpy() - offset[seed_row]
        mismatches = np.concatenate([[-1], np.flatnonzero(~is_match), [len(hashes)]])
        next_mismatch = np.searchsorted(mismatches, seeds)
        starts = np.maximum(mismatches[next_mismatch - 1] + 1, target.bounds[seed_row])
        ends = np.minimum(mismatches[next_mismatch], target.bounds[seed_row + 1])
        repeat_idx = np.flatnonzero(ends - starts >= self.window)
        repeat_idx = repeat_idx[np.unique(starts[repeat_idx], return_index=True)[1]]

        seed_hashes = ngram_hashes(hashes, self.seed)
        word_to_seed = np.full(len(hashes), -1)
        word_to_seed[seeds] = np.arange(len(seeds))
        windows, window_anchors = self.choose(target, seed_hashes)
        seed_idx = word_to_seed[window_anchors]
        is_unmatched = (seed_idx >= 0) & (
            (windows < starts[seed_idx]) | (windows + self.window > ends[seed_idx])
        )
        windows = windows[is_unmatched]
        window_anchors = window_anchors[is_unmatched]

        starts = np.append(starts[repeat_idx], windows)
        ends = np.append(ends[repeat_idx], windows + self.window)
        row_idx = word_row[starts]
        null_hashes = pa.nulls(len(repeat_idx), pa.int64())
        unmatched_hashes = (
            seed_hashes[window_anchors],
            ngram_hashes(hashes, self.window)[windows],
        )
        return [
            *(chunk[name].take(row_idx) for name in _TEXT_KEY),
            starts + offset[row_idx],
            ends + offset[row_idx],
            *(
                pa.concat_arrays([null_hashes, pa.array(values.view(np.int64))])
                for values in unmatched_hashes
            ),
        ]


def _find_seed_runs(anchors: DataFrame) -> DataFrame:
    """Join later occurrences of each shared anchor to the earliest, and group them by page pair and alignment."""
    occurrence = F.struct(*_TEXT_KEY, "position", "from_byte", "to_byte")
    earliest = anchors.groupBy("anchor").agg(
        F.min(occurrence).alias("source"), F.max("doc_id").alias("last_id")
    )
    shared_anchors = earliest.filter(F.col("source.doc_id") < F.col("last_id")).drop(
        "last_id"
    )
    seeds = join_aggregate(anchors, shared_anchors, ["anchor"]).filter(
        occurrence != F.col("source")
    )
    return seeds.groupBy(
        *_TEXT_KEY,
        F.col("source.doc_id").alias("source_id"),
        F.col("source.version").alias("source_version"),
        (F.col("position") - F.col("source.position")).alias("shift"),
        F.floor(F.col("position") / _PAGE_WORDS).alias("page"),
        F.floor(F.col("source.position") / _PAGE_WORDS).alias("source_page"),
    ).agg(
        F.collect_set("position").alias("seeds"),
        F.min("from_byte").alias("from_byte"),
        F.max("to_byte").alias("to_byte"),
        F.min("source.from_byte").alias("source_from_byte"),
        F.max("source.to_byte").alias("source_to_byte"),
    )


def _with_excerpts(
    runs: DataFrame, texts: DataFrame, winnowing: Winnowing, stage: Stage
) -> DataFrame:
    """Add the excerpt around each seed run, and the source excerpt if the source document has a smaller id."""

    def build_pages(ids: DataFrame) -> DataFrame:
        selected_texts = KeySet(ids, stage).select(texts, texts["doc_id"])
        return map_chunks(selected_texts, winnowing.pages, _PAGE_SCHEMA).dropDuplicates(
            _PAGE_KEY
        )

    def slice_text(start: str, end: str) -> Column:
        return F.substring("text", F.col(start) + 1, F.col(end) - F.col(start))

    source_excerpt = F.when(
        F.col("source_id") < F.col("doc_id"),
        slice_text("source_from_byte", "source_to_byte"),
    )
    sources = build_pages(runs.select("source_id")).toDF(*_SOURCE_PAGE_KEY, "text")
    joined = (
        join_aggregate(runs, sources, _SOURCE_PAGE_KEY)
        .withColumn("source_excerpt", source_excerpt)
        .drop("text")
    )
    return joined.join(build_pages(runs.select("doc_id")), _PAGE_KEY).select(
        *_TEXT_KEY,
        "seeds",
        F.array_min("seeds").alias("first_seed"),
        "shift",
        slice_text("from_byte", "to_byte").alias("excerpt"),
        "source_excerpt",
    )


def _find_repeats(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return a materialized table of the ``repeats`` of every text that has any. The spans may overlap."""
    with staging(texts.sparkSession) as stage:
        with staging(texts.sparkSession) as stage_anchors:
            runs = stage(
                _find_seed_runs(
                    stage_anchors(map_chunks(texts, winnowing.anchors, _ANCHOR_SCHEMA))
                )
            )
        extended = stage(
            map_chunks(
                _with_excerpts(runs, texts, winnowing, stage),
                winnowing.extend,
                _MATCH_SCHEMA,
            )
        )
        matches = extended.filter(F.isnull("window"))
        windows = extended.filter(F.isnotnull("window"))
        id_ranges = windows.groupBy("anchor", "window").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        shared = id_ranges.filter(F.col("first") < F.col("last"))
        duplicates = join_aggregate(windows, shared, ["anchor", "window"]).filter(
            F.col("doc_id") > F.col("first")
        )
        spans = matches.unionByName(duplicates.select(matches.columns))
        return materialize(
            spans.groupBy(_TEXT_KEY).agg(
                F.collect_list(F.struct("start", "end")).alias("repeats")
            )
        )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _remove_repeats(chunk: pa.RecordBatch) -> list:
    """Merge each text's overlapping or adjacent repeats, and remove them along with their trailing whitespace."""
    words = split_words(chunk["text"])
    repeats = chunk["repeats"].flatten()
    if not len(repeats):
        zeros = np.zeros(len(chunk) + 1, np.int64)
        return [words.counts(), zeros[1:], to_list_array(repeats, zeros), chunk["text"]]
    row_idx, _ = expand_segments(
        pc.list_value_length(chunk["repeats"]).fill_null(0).to_numpy()
    )
    removed = _coverage_mask(
        len(words.starts),
        *(words.bounds[row_idx] + pos.to_numpy() for pos in repeats.flatten()),
    )
    is_interior = np.concatenate([[False], removed[:-1] & removed[1:], [False]])
    is_interior[words.bounds] = False
    starts = np.flatnonzero(removed & ~is_interior[:-1])
    ends = np.flatnonzero(removed & ~is_interior[1:]) + 1
    row_idx = np.searchsorted(words.bounds, starts, "right") - 1
    merged_spans = pa.record_batch(
        {"start": starts - words.bounds[row_idx], "end": ends - words.bounds[row_idx]}
    )

    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.offsets[row_idx + 1]
    )
    keep_mask = ~_coverage_mask(len(words.data), words.starts[starts], end_bytes)
    kept_text = to_binary_array(
        words.data[keep_mask], lengths_to_offsets(keep_mask)[words.offsets]
    )
    return [
        words.counts(),
        segment_sums(removed, words.bounds),
        to_list_array(
            merged_spans.to_struct_array(), np.searchsorted(starts, words.bounds)
        ),
        pc.if_else(chunk["text"].is_valid(), kept_text, None).view(pa.large_string()),
    ]


def remove_repeated_passages(
    docs: DataFrame,
    winnowing: Winnowing = Winnowing(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``repeats`` and ``kept_text`` to every row, replacing columns of those names.

    Text is split into words on ASCII whitespace, without normalization. A word is removed if it lies in a
    window that also appears in the original text of a document with a smaller id. ``repeats`` lists the
    maximal removed word ranges, end exclusive. The remaining text keeps its spacing, and nulls are preserved.

    Each row is evaluated on its own text. Rows that share an id are not deduplicated against each other,
    and rows with a null id are excluded from matching. An empty input returns no rows.
    """
    docs = docs.select(columns_except(docs, ["repeats"]))
    doc_id = quoted_col(docs, id_column).cast("bigint")
    text = quoted_col(docs, text_column).cast("string")
    texts = docs.select(
        doc_id.alias("doc_id"), F.hash(text).alias("version"), text.alias("text")
    ).dropna()
    repeats = _find_repeats(texts, winnowing)

    affected_ids = KeySet(repeats.select("doc_id"))
    join_condition = [doc_id == repeats["doc_id"], F.hash(text) == repeats["version"]]
    affected_docs = affected_ids.select(docs, doc_id).join(
        repeats, join_condition, "left"
    )
    rows = affected_docs.select(*columns_except(docs, []), repeats["repeats"])
    rows = rows.union(
        affected_ids.reject(docs, doc_id).withColumn("repeats", F.lit(None))
    )
    inputs = {
        "text": quoted_col(rows, text_column).cast("string"),
        "repeats": rows["repeats"],
    }
    return with_computed_columns(rows, inputs, _remove_repeats, _RESULT_SCHEMA)
