"""Find similarity edges within pools of candidate documents without materializing all pairs.

Each pool is hash-partitioned into blocks of bounded weight. A tile is a pair of blocks compared in one task.
Members marked ``settled`` need no comparison with each other, so their blocks pair only with unsettled blocks.
Tiles are processed in two passes. The first uses only signatures and keeps members with a likely match.
Texts are fetched for those members only, and the second pass verifies edges against the full shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.chunks import split_batch
from rollcall.llm.components import EDGE_SCHEMA
from rollcall.llm.key_sets import KeySet
from rollcall.llm.minhash import MinHash
from rollcall.operators.skew import join_aggregate
from rollcall.sources.scratch import Stage

# A member's weight is its shingle count plus this fixed overhead, which caps a block at about 1,000 members.
MEMBER_WEIGHT = 2**10
BLOCK_WEIGHT = 2**20

_TILE_KEY = ["pool", "left", "right"]


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per member for each tile containing its ``block``. Unsettled blocks are numbered first."""
    settled = F.col("settled")
    weight = F.col("n_shingles") + MEMBER_WEIGHT
    n_open, n_settled = (
        F.ceil(F.sum(weight * mask.cast("int")) / block_weight)
        for mask in (~settled, settled)
    )
    block_counts = members.groupBy("pool").agg(
        n_open.alias("n_open"), n_settled.alias("n_settled")
    )
    doc_hash = F.xxhash64("doc_id")
    block = F.when(settled, F.col("n_open") + F.pmod(doc_hash, "n_settled")).otherwise(
        F.pmod(doc_hash, "n_open")
    )
    n_paired_blocks = F.col("n_open") + F.when(settled, 0).otherwise(F.col("n_settled"))
    return (
        join_aggregate(members, block_counts, ["pool"])
        .withColumn("block", block)
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"left": F.least("block", "met"), "right": F.greatest("block", "met")}
        )
        .select(*_TILE_KEY, "block", "band", "doc_id", "label")
    )


def _list_array_to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    values = list_array.combine_chunks().flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _iter_candidates(
    tile: pa.Table, labels: np.ndarray, minhash: MinHash
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each left-block member with its likely matches in the right block and their estimated similarities.

    Skips candidates that currently have the member's label or share a bucket with it in an earlier band.
    """
    block = tile["block"].to_numpy()
    signatures = _list_array_to_matrix(tile["signature"])
    prior_buckets = _list_array_to_matrix(tile["earlier"])
    is_pending = block == tile["right"][0].as_py()
    for member in np.flatnonzero(block == tile["left"][0].as_py()):
        is_pending[member] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[member]))
        estimates = minhash.estimate(signatures[member], signatures[candidates])
        match_idx = np.flatnonzero(estimates >= minhash.least_estimate)
        match_idx = match_idx[
            (prior_buckets[candidates[match_idx]] != prior_buckets[member]).all(axis=1)
        ]
        if len(match_idx):
            yield member, candidates[match_idx], estimates[match_idx]


def _screen_candidates(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Keep members with a likely match, adding the sum of their estimated similarities as ``affinity``."""
    affinity = np.zeros(len(tile))
    has_candidate = np.zeros(len(tile), bool)
    for member, candidates, estimates in _iter_candidates(
        tile, tile["label"].to_numpy(), minhash
    ):
        affinity[member] += estimates.sum()
        affinity[candidates] += estimates
        has_candidate[member] = has_candidate[candidates] = True
    return tile.append_column("affinity", pa.array(affinity)).filter(has_candidate)


def _verify_candidates(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return a spanning forest of verified matches. High-affinity members go first, as they merge the most labels."""
    tile = tile.sort_by([("affinity", "descending")])
    text_chunks = (
        chunk["text"]
        for batch in tile.select(["text"]).to_batches()
        for chunk in split_batch(batch)
    )
    shingle_sets = [
        shingles for texts in text_chunks for shingles in minhash.shingle_sets(texts)
    ]
    labels = tile["label"].to_numpy().copy()
    edges = []
    for member, candidates, _ in _iter_candidates(tile, labels, minhash):
        is_similar = minhash.are_similar(
            shingle_sets[member], [shingle_sets[candidate] for candidate in candidates]
        )
        matched_labels = np.unique(labels[candidates[is_similar]])
        edges.extend((labels[member], label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[member]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def link_pools(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_weight: int,
    stage: Stage,
) -> DataFrame:
    """Return staged edges (``a``, ``b``) connecting the labels of similar pool members, unless both are settled.

    :param members: DataFrame with ``pool``, ``doc_id``, ``n_shingles``, ``settled``, the pool's ``band``,
        and ``label`` (the id of a document known to be in the same component). Every pool must contain
        at least one unsettled member.
    """

    def screen_tile(tile: pa.Table) -> pa.Table:
        return _screen_candidates(tile, minhash)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, minhash)

    prior_buckets = F.slice("buckets", 1, F.col("band")).alias("earlier")
    tile_members = _assign_tiles(members, block_weight).join(sketches, "doc_id")
    tile_members = tile_members.select(
        *_TILE_KEY, "block", "doc_id", "label", "signature", prior_buckets
    )
    screened_schema = tile_members.withColumn(
        "affinity", F.lit(0.0)
    ).schema.toNullable()
    screened = stage(
        tile_members.groupBy(_TILE_KEY).applyInArrow(screen_tile, screened_schema)
    )
    candidate_texts = (
        KeySet(screened.select("doc_id"), stage)
        .select(texts, texts["doc_id"])
        .distinct()
    )
    return stage(
        screened.join(candidate_texts, "doc_id")
        .groupBy(_TILE_KEY)
        .applyInArrow(verify_tile, EDGE_SCHEMA)
    )
