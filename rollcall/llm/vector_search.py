"""Exact top-k inner product search with vector-approximation files (Weber, Schek and Blott, 1998).

The index stores each block of vectors in two Parquet columns: exact values, and one cell index per component.
A search first scans only the cells. These bound each vector's distance to a query, defined as the negative
inner product, and the upper bounds of k nearby vectors prune most blocks. In the remaining blocks, exact
vectors are read in order of their lower bounds, until none can displace the k-th result.

Each scan task pairs a bounded shard of blocks (the ``shelf`` column) with a bounded group of queries, and emits
candidate blocks rather than vectors. Neither side is broadcast, and duplicate vectors cause neither task skew
nor a pairwise expansion.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.chunks import lengths_to_offsets, to_list_array
from rollcall.llm.columns import quoted_col
from rollcall.operators.skew import broadcast_if_small, top_k_per_group
from rollcall.sources.scratch import Stage, materialize, create_scratch_folder, staging

# At 64 dimensions, a block holds 2,048 vectors and a group 16,384 queries. A shard's cells take 16 MB.
BLOCK_COMPONENTS = 2**17
GROUP_COMPONENTS = 2**20
BLOCKS_PER_SHARD = 128
# Shorter vectors are counted at this length, which caps the number of vectors in a block.
_MIN_VECTOR_LENGTH = 16
_BOUNDS_BATCH_SIZE = 2**18
# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18

_BLOCK_SCHEMA = (
    "block int, ids binary, cells binary, lowest binary, highest binary, exact binary"
)
_CANDIDATE_SCHEMA = "vec_id bigint, uppers array<double>, blocks array<struct<block: int, lower: double>>"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize_embeddings(
    embeddings: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to floor(scale * x).

    Rows with a null id or vector are dropped, as are vectors with a null or non-finite component
    and those whose norm is large enough (about 3e9 after scaling) for a score to overflow.
    """
    scaled = F.transform(
        quoted_col(embeddings, vector_column), lambda x: x.cast("double") * scale
    )
    rows = embeddings.select(
        quoted_col(embeddings, id_column).cast("bigint").alias("vec_id"),
        scaled.alias("vector"),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    valid_rows = rows.filter(F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM))
    return valid_rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


def _to_padded_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``length``."""
    if length == 0:
        return np.zeros((len(vectors), 0), np.int64)
    padded = pc.list_slice(vectors, 0, length, return_fixed_size_list=True)
    return padded.flatten().fill_null(0).to_numpy().reshape(len(vectors), length)


class Approximations(NamedTuple):
    """The quantization ``cells`` of each vector, and each cell's ``lowest`` and ``highest`` value per dimension."""

    cells: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, bits: int) -> "Approximations":
        """Quantize each dimension into 2 ** ``bits`` cells.

        Most edges are evenly spaced, because the best matches lie in the tails. A quarter are quantiles,
        so that an outlier cannot force all other vectors into one cell.
        """
        ordered = np.sort(vectors, axis=0)
        quantiles = ordered[
            np.linspace(0, len(vectors) - 1, 2**bits // 4 + 1).round().astype(int)[1:-1]
        ]
        uniform_edges = (
            np.linspace(ordered[0], ordered[-1], 2**bits + 1 - len(quantiles))
            .round()
            .astype(np.int64)
        )
        edges = np.sort(np.vstack([quantiles, uniform_edges]), axis=0)
        cells = np.zeros(vectors.shape, np.min_scalar_type(2**bits - 1))
        for edge in edges[1:-1]:
            cells += vectors >= edge
        return cls(cells, edges[:-1], np.vstack([edges[1:-1] - 1, edges[-1:]]))

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and half-widths of each vector's cell, with a margin to absorb rounding errors."""
        low, high = (
            np.take_along_axis(bounds, self.cells, axis=0)
            for bounds in (self.lowest, self.highest)
        )
        margin = (
            (np.abs(low) + np.abs(high))
            * 2
            * (self.cells.shape[1] + 2)
            * np.finfo(float).eps
        )
        return (low + high) / 2, (high - low) / 2 + margin


def refine_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    lower: np.ndarray,
    cutoff: float,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of the top ``k`` vectors that may lie within ``cutoff``, and the number read.

    ``lower`` holds a lower bound on each vector's distance, or infinity for an excluded vector.
    """
    candidates = np.flatnonzero((lower <= cutoff) & (lower < np.inf))
    candidates = candidates[np.argsort(lower[candidates])]
    top_k = candidates[:0]
    distances = np.zeros(0, np.int64)
    n_read = 0
    while n_read < len(candidates) and (
        len(top_k) < k or lower[candidates[n_read]] <= distances[-1]
    ):
        batch = candidates[n_read : n_read + max(2 * k, n_read // 2)]
        top_k = np.append(top_k, batch)
        distances = np.append(distances, -(vectors[batch] @ query))
        order = np.lexsort((ids[top_k], distances))[:k]
        top_k = top_k[order]
        distances = distances[order]
        n_read = n_read + len(batch)
    return ids[top_k], -distances, n_read


def _pack(values: np.ndarray) -> bytes:
    """Serialize an integer array as .npy, which preserves its shape, using the narrowest dtype that fits."""
    buffer = io.BytesIO()
    np.save(
        buffer,
        values.astype(
            np.min_scalar_type(
                min(int(values.min(initial=0)), ~int(values.max(initial=0)))
            )
        ),
    )
    return buffer.getvalue()


def _unpack(packed: bytes) -> np.ndarray:
    return np.load(io.BytesIO(packed)).astype(np.int64)


def _quantize_block(block: pa.Table, bits: int) -> pa.Table:
    """Quantize and serialize a block, producing one row per distinct vector length."""
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    rows = []
    for length in map(int, np.unique(lengths)):
        subset = block.filter(lengths == length)
        exact = _to_padded_matrix(subset["vector"].combine_chunks(), length)
        arrays = {
            "ids": subset["vec_id"].to_numpy(),
            **Approximations.of(exact, bits)._asdict(),
            "exact": exact,
        }
        rows.append({name: _pack(values) for name, values in arrays.items()})
    return pa.Table.from_pylist(rows).add_column(
        0, "block", block["block"][: len(rows)]
    )


class _BoundingBoxes:
    """Bounding boxes of the vectors in one index row, derived from their cells."""

    def __init__(self, row: dict):
        self.ids = _unpack(row["ids"])
        centres, self.half_widths = Approximations(
            *(_unpack(row[name]) for name in Approximations._fields)
        ).boxes()
        self.weights = -np.hstack([centres, self.half_widths]).T

    def lower_bounds(
        self, queries: pa.Table
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each query batch, its vectors as a matrix, and a lower bound on every query-to-vector distance."""
        for batch in queries.to_batches(
            max(1, _BOUNDS_BATCH_SIZE // max(self.weights.shape))
        ):
            query_matrix = _to_padded_matrix(batch["vector"], self.half_widths.shape[1])
            lower = (
                np.hstack([query_matrix, np.abs(query_matrix)], dtype=float)
                @ self.weights
            )
            lower[batch["vec_id"].to_numpy()[:, None] == self.ids] = np.inf
            yield batch, query_matrix, lower

    def upper_bounds(
        self, query_matrix: np.ndarray, lower: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield an upper bound on each query's distance to its best candidate in each of ``k`` slices of the vectors.

        Any ``k`` distinct vectors bound the k-th result, so the others need no upper bound.
        """
        edges = np.unique(np.linspace(0, len(self.ids), k + 1).astype(int))
        for start, end in pairwise(edges):
            best = start + lower[:, start:end].argmin(axis=1)
            yield lower[np.arange(len(best)), best] + 2 * np.vecdot(
                np.abs(query_matrix), self.half_widths[best]
            )


def _scan_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """For each query, return the upper bounds of ``k`` nearby vectors and the blocks those bounds cannot prune."""
    uppers = np.full((len(queries), k), np.inf)
    lowers = np.empty((len(queries), len(shard)))
    for block_idx, boxes in enumerate(map(_BoundingBoxes, shard.to_pylist())):
        rows = slice(0, 0)
        for batch, query_matrix, lower in boxes.lower_bounds(queries):
            rows = slice(rows.stop, rows.stop + len(batch))
            lowers[rows, block_idx] = lower.min(axis=1)
            uppers[rows] = np.sort(
                np.column_stack(
                    [uppers[rows], *boxes.upper_bounds(query_matrix, lower, k)]
                )
            )[:, :k]
    is_candidate = (lowers <= uppers[:, -1:]) & (lowers < np.inf)
    blocks = pa.record_batch(
        {
            "block": shard["block"].to_numpy()[is_candidate.nonzero()[1]],
            "lower": lowers[is_candidate],
        }
    )
    return pa.table(
        {
            "vec_id": queries["vec_id"],
            "uppers": to_list_array(
                pa.array(uppers.ravel()), np.arange(len(queries) + 1) * k
            ),
            "blocks": to_list_array(
                blocks.to_struct_array(), lengths_to_offsets(is_candidate.sum(axis=1))
            ),
        }
    )


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` among the block's vectors that may lie within its ``cutoff``."""
    results = [[np.zeros(0, np.int64)] * 3]
    for row in block.to_pylist():
        boxes = _BoundingBoxes(row)
        exact = _unpack(row["exact"])
        for batch, query_matrix, lowers in boxes.lower_bounds(queries):
            query_ids = batch["vec_id"].to_numpy()
            cutoffs = batch["cutoff"].to_numpy()
            for query_id, query, lower, cutoff in zip(
                query_ids, query_matrix, lowers, cutoffs
            ):
                nearest_ids, scores, _ = refine_candidates(
                    query, exact, boxes.ids, lower, cutoff, k
                )
                results.append(
                    [np.full(len(nearest_ids), query_id), nearest_ids, scores]
                )
    return pa.table(
        [np.concatenate(values) for values in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _partition_count(components: int) -> Column:
    """Return an aggregate counting the partitions needed at ``components`` vector components each, at least one."""
    return F.greatest(
        F.ceil(
            F.sum(F.greatest(F.size("vector"), F.lit(_MIN_VECTOR_LENGTH))) / components
        ),
        F.lit(1),
    )


def _explode_range(n: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n) - 1))


@dataclass(frozen=True)
class VectorIndex:
    """A reusable index of vector blocks stored in ``folder``. The optional fields only control task size."""

    spark: SparkSession
    folder: str
    group_components: int = GROUP_COMPONENTS
    blocks_per_shelf: int = BLOCKS_PER_SHARD

    def build(
        self,
        vectors: DataFrame,
        bits: int = 6,
        block_components: int = BLOCK_COMPONENTS,
    ) -> "VectorIndex":
        """Index every row returned by :func:`quantize_embeddings`. The folder must not exist yet."""

        def quantize_block(block: pa.Table) -> pa.Table:
            return _quantize_block(block, bits)

        with staging(self.spark) as stage:
            # Materialized row ids spread duplicate rows across blocks and keep the assignment stable on task retries.
            rows = stage(
                vectors.select(
                    "vec_id", "vector", F.monotonically_increasing_id().alias("serial")
                )
            )
            block = F.pmod(
                F.hash("serial"),
                F.lit(rows.agg(_partition_count(block_components)).first()[0]),
            ).alias("block")
            blocks = (
                rows.select(block, "vec_id", "vector")
                .groupBy("block")
                .applyInArrow(quantize_block, _BLOCK_SCHEMA)
            )
            # Cap the rows per file: they are wide, and a reader would otherwise load thousands in one batch.
            blocks.write.option("maxRecordsPerFile", BLOCKS_PER_SHARD).parquet(
                self.folder
            )
        return self

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(_BLOCK_SCHEMA).parquet(self.folder)

    def scan(self, queries: DataFrame, k: int) -> DataFrame:
        """Scan only the cells to get ``k`` small ``uppers`` and the candidate ``blocks`` per staged query and shard."""
        cells = self._blocks().drop("exact")
        n_blocks = max(cells.count(), 1)
        n_groups = queries.agg(_partition_count(self.group_components)).first()[0]
        target_shards = math.ceil(self.spark.sparkContext.defaultParallelism / n_groups)
        n_shards = max(
            math.ceil(n_blocks / self.blocks_per_shelf), min(n_blocks, target_shards)
        )
        shards = cells.withColumn("shelf", F.col("block") % n_shards).withColumn(
            "group", _explode_range(n_groups)
        )
        groups = queries.withColumn("group", F.pmod(F.hash("vec_id"), F.lit(n_groups)))
        groups = groups.withColumn("shelf", _explode_range(n_shards))

        def scan_shard(shard: pa.Table, group: pa.Table) -> pa.Table:
            return _scan_shard(shard, group, k)

        keys = ["shelf", "group"]
        return (
            shards.groupBy(keys)
            .cogroup(groups.groupBy(keys))
            .applyInArrow(scan_shard, _CANDIDATE_SCHEMA)
        )

    @staticmethod
    def visits(scanned: DataFrame, k: int) -> DataFrame:
        """Return one row per query and candidate ``block``, with its k-th upper bound over all shards as ``cutoff``."""
        uppers = scanned.select("vec_id", F.explode("uppers").alias("cutoff"))
        cutoffs = top_k_per_group(uppers, ["vec_id"], ["cutoff"], k).filter(
            F.col("position") == k
        )
        candidates = F.array_distinct(
            F.filter("blocks", lambda block: block["lower"] <= F.col("cutoff"))["block"]
        )
        return scanned.join(cutoffs, "vec_id").select(
            "vec_id", "cutoff", F.explode(candidates).alias("block")
        )

    def _read_exact(self, block_queries: DataFrame, k: int, stage: Stage) -> DataFrame:
        """Search the candidate blocks. A block with many queries is replicated across tasks, one per query group."""
        n_groups = _partition_count(self.group_components).cast("int").alias("n_groups")
        group_counts = broadcast_if_small(
            stage(block_queries.groupBy("block").agg(n_groups))
        )
        blocks = (
            self._blocks()
            .join(group_counts, "block")
            .withColumn("group", _explode_range(F.col("n_groups")))
        )
        groups = block_queries.join(group_counts, "block").select(
            "block",
            F.pmod(F.hash("vec_id"), "n_groups").alias("group"),
            "vec_id",
            "vector",
            "cutoff",
        )

        def search_block(block: pa.Table, group: pa.Table) -> pa.Table:
            return _search_block(block, group, k)

        keys = ["block", "group"]
        return (
            blocks.drop("n_groups")
            .groupBy(keys)
            .cogroup(groups.groupBy(keys))
            .applyInArrow(search_block, _RESULT_SCHEMA)
        )

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return each query's top ``k`` vectors by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries use the output format of :func:`quantize_embeddings`; other columns are ignored. A query never
        matches rows with its own id, and returns all others if there are fewer than ``k``. Ties go to the smaller
        id. Duplicate vectors are ranked separately. Duplicate query ids are deduplicated, keeping the
        lexicographically greatest vector. Shorter vectors are zero-padded. An empty input returns no rows.
        """
        with staging(self.spark) as stage:
            unique_queries = stage(
                queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
            )
            candidates = stage(self.visits(stage(self.scan(unique_queries, k)), k))
            matches = self._read_exact(
                candidates.join(unique_queries, "vec_id"), k, stage
            )
            top_k = top_k_per_group(
                matches, ["query_id"], [F.desc("score"), "vec_id"], k
            )
            return materialize(
                top_k.select(
                    "query_id", F.col("position").alias("rank"), "vec_id", "score"
                )
            )


def top_k_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    bits: int = 6,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Build an index of ``vectors`` in the shared scratch folder and run :meth:`VectorIndex.search` on it."""
    index = VectorIndex(
        vectors.sparkSession,
        f"{create_scratch_folder(vectors.sparkSession, 'vectors')}/index",
    )
    return index.build(vectors, bits, block_components).search(queries, k)
