"""Match each voting to another in the same term with nearly identical member choices.

A voting's pattern is its set of (member, choice) pairs, and similarity is the Jaccard index of two
patterns. Duplicate patterns are matched directly. Distinct patterns are searched with MinHash LSH, first using
long bands, which yield few candidates, and then shorter ones. A voting's search stops early once its match is
unlikely to improve. Longer terms have closer matches, so their searches stop sooner.

Candidate pairs depend only on the patterns. Pools and tiles just partition the work: each task compares
a bounded set of patterns by matrix multiplication and emits the best match for each query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall.operators.packing import BLOCK_SIZE
from rollcall.operators.skew import top_k_per_group, join_aggregate
from rollcall.operators.tiles import (
    CHOICE_CODES,
    choice_code,
    build_group_result,
    bitmaps_to_bool_matrix,
)
from rollcall.schemas import BIGINT, DOUBLE, VOTING_KEY, voting_keyed_struct
from rollcall.sources.scratch import materialize, staging

_MATCH_SCHEMA = voting_keyed_struct(
    match_sitting=BIGINT, match_vote_id=BIGINT, similarity=DOUBLE
)

# Target probability of finding a qualifying match.
_TARGET_RECALL = 0.97
# Number of MinHash values per band in each pass.
_BAND_LENGTHS = (32, 12, 4)
# Small buckets are pooled to about this fraction of a tile, which is cheaper than processing each separately.
_POOL_FRACTION = 1 / 8
_BITMAPS_PER_PRODUCT = 64
_BALLOTS_PER_BATCH = 2048


def _count_intersections(
    tile: pa.Table, query_idx: np.ndarray, candidate_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each pattern in a tile and the intersection size of each query-candidate pair."""
    patterns = tile["pattern"].combine_chunks()
    row_idx = pc.list_parent_indices(patterns).to_numpy()
    bitmap_keys, bits = (field.to_numpy() for field in patterns.flatten().flatten())
    unique_keys, col_idx = np.unique(bitmap_keys, return_inverse=True)
    intersections = np.zeros((len(query_idx), len(candidate_idx)), np.float32)
    for start in range(0, len(unique_keys), _BITMAPS_PER_PRODUCT):
        bitmaps = np.zeros(
            (len(tile), min(_BITMAPS_PER_PRODUCT, len(unique_keys) - start)), np.int64
        )
        in_batch = (col_idx >= start) & (col_idx < start + _BITMAPS_PER_PRODUCT)
        bitmaps[row_idx[in_batch], col_idx[in_batch] - start] = bits[in_batch]
        indicators = (
            bitmaps_to_bool_matrix(bitmaps.ravel())
            .reshape(len(tile), -1)
            .astype(np.float32)
        )
        intersections += indicators[query_idx] @ indicators[candidate_idx].T
    return np.bincount(row_idx, bitmaps_to_bool_matrix(bits).sum(axis=1)), intersections


def _find_best_matches_in_tile(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("sitting", "ascending"), ("vote_id", "ascending")])
    sitting = tile["sitting"].to_numpy()
    vote_id = tile["vote_id"].to_numpy()
    query_idx = np.flatnonzero(tile["asks"].to_numpy())
    candidate_idx = np.flatnonzero(~tile["asks"].to_numpy())
    if not len(candidate_idx):
        return to_arrow_schema(_MATCH_SCHEMA).empty_table()
    sizes, intersections = _count_intersections(tile, query_idx, candidate_idx)
    similarity = intersections / (
        sizes[query_idx, None] + sizes[candidate_idx] - intersections
    )
    bucket = tile["bucket"].to_numpy()
    similarity[bucket[query_idx, None] != bucket[candidate_idx]] = -1
    similarity[
        (sitting[query_idx, None] == sitting[candidate_idx])
        & (vote_id[query_idx, None] == vote_id[candidate_idx])
    ] = -1
    best_idx = candidate_idx[similarity.argmax(axis=1)]
    matches = {
        "match_sitting": sitting[best_idx],
        "match_vote_id": vote_id[best_idx],
        "similarity": similarity.max(axis=1),
    }
    return build_group_result(
        tile,
        ["term"],
        sitting=sitting[query_idx],
        vote_id=vote_id[query_idx],
        **matches,
    )


def _minima(patterns: pa.ListArray, n_hashes: int) -> np.ndarray:
    """Compute the MinHash signature of each pattern in a single pass over its ballots."""
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=n_hashes + 1, dtype=np.uint64) | 1
    )
    bitmap_keys, bits = (field.to_numpy() for field in patterns.flatten().flatten())
    bitmap_idx, bit_idx = np.nonzero(bitmaps_to_bool_matrix(bits))
    row_idx = pc.list_parent_indices(patterns).to_numpy()[bitmap_idx]
    ballot_hashes = bitmap_keys[bitmap_idx].view(
        np.uint64
    ) * BLOCK_SIZE + bit_idx.astype(np.uint64)
    for _ in range(3):
        ballot_hashes = (ballot_hashes ^ ballot_hashes >> 32) * multipliers[-1]
    ballot_hashes = (ballot_hashes >> 32).astype(np.uint32) | 1
    multipliers = multipliers[:-1].astype(np.uint32)
    signatures = np.full((len(patterns), n_hashes), 2**32 - 1, np.uint32)
    for start in range(0, len(ballot_hashes), _BALLOTS_PER_BATCH):
        batch_rows, row_offsets = np.unique(
            row_idx[start : start + _BALLOTS_PER_BATCH], return_index=True
        )
        permuted = np.multiply.outer(
            multipliers, ballot_hashes[start : start + _BALLOTS_PER_BATCH]
        )
        signatures[batch_rows] = np.minimum(
            signatures[batch_rows], np.minimum.reduceat(permuted, row_offsets, axis=1).T
        )
    return signatures


def _with_minhash_signatures(patterns: DataFrame, n_hashes: int) -> DataFrame:
    def append_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [
                signature.tobytes() for signature in _minima(batch["pattern"], n_hashes)
            ]
            yield batch.append_column("signature", pa.array(signatures, pa.binary()))

    return patterns.mapInArrow(
        append_signatures, patterns.withColumn("signature", F.lit(b"")).schema
    )


def _lsh_buckets(n_bands: int, band_length: int) -> Column:
    """Return one LSH bucket per band by hashing the band's first ``band_length`` four-byte MinHash values."""
    starts = (1 + 4 * max(_BAND_LENGTHS) * band for band in range(n_bands))
    return F.array(
        *(
            F.xxhash64(F.lit(start), F.substring("signature", start, 4 * band_length))
            for start in starts
        )
    )


def _search_candidate_pools(entries: DataFrame, tile_size: int) -> DataFrame:
    """Compare each ``is_open`` entry with all others in its bucket. Large pools are split into a grid of tiles."""
    pool_key = ["term", "pool"]
    grids = entries.groupBy(pool_key).agg(
        F.ceil(F.count_if("is_open") / tile_size).alias("n_rows"),
        F.ceil(F.count("*") / tile_size).alias("n_columns"),
    )

    def hash_index(count_col: str) -> Column:
        return F.pmod(F.xxhash64("sitting", "vote_id"), count_col)

    def assign_tile(row: Column, column: Column, is_query: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_query).alias("asks")
        )

    query_tiles = F.transform(
        F.sequence(F.lit(0), F.col("n_columns") - 1),
        lambda i: assign_tile(hash_index("n_rows"), i, True),
    )
    candidate_tiles = F.transform(
        F.sequence(F.lit(0), F.col("n_rows") - 1),
        lambda i: assign_tile(i, hash_index("n_columns"), False),
    )
    assignments = F.when(
        F.col("is_open"), F.concat(query_tiles, candidate_tiles)
    ).otherwise(candidate_tiles)
    active_pool_entries = join_aggregate(
        entries, grids.where(F.col("n_rows") > 0), pool_key
    )
    tiles = active_pool_entries.select(
        *VOTING_KEY, "pool", "bucket", "pattern", F.inline(assignments)
    )
    return tiles.groupBy(*pool_key, "row", "column").applyInArrow(
        _find_best_matches_in_tile, _MATCH_SCHEMA
    )


def _match_duplicate_patterns(
    patterns: DataFrame, distinct_patterns: DataFrame
) -> DataFrame:
    """Match each voting with a duplicate pattern to its first occurrence, and the first occurrence to the last."""
    voting = F.struct("sitting", "vote_id")
    duplicates = distinct_patterns.where(voting != F.col("last")).select(
        "term", "pattern", voting.alias("first"), "last"
    )
    match = F.when(voting == F.col("first"), F.col("last")).otherwise(F.col("first"))
    matched = patterns.join(duplicates, ["term", "pattern"])
    return matched.select(
        *VOTING_KEY, match["sitting"], match["vote_id"], F.lit(1.0)
    ).toDF(*_MATCH_SCHEMA.names)


def find_similar_votings(
    choices: DataFrame,
    threshold: float = 0.8,
    tolerance: float = 0.05,
    tile_size: int = 2048,
) -> DataFrame:
    """Return at most one match per voting, with its exact Jaccard similarity, which is at least ``threshold``.

    If a voting has a match, one within ``tolerance`` of the best is found with at least 97% probability.
    ``tile_size`` has no effect on the result.
    """
    n_bands = math.ceil(-math.log(1 - _TARGET_RECALL) / threshold ** min(_BAND_LENGTHS))
    bitmap_key = (
        F.col("id_block") * (len(CHOICE_CODES) + 1) + choice_code(F.col("vote"))
    ).alias("place")
    voting = F.struct("sitting", "vote_id")
    match_order = [F.desc("similarity"), "match_sitting", "match_vote_id"]
    with staging(choices.sparkSession) as stage:
        pattern = F.sort_array(F.collect_list(F.struct(bitmap_key, "id_bits"))).alias(
            "pattern"
        )
        patterns = stage(choices.groupBy(VOTING_KEY).agg(pattern))
        deduplicated = patterns.groupBy("term", "pattern").agg(
            F.min(voting).alias("first"), F.max(voting).alias("last")
        )
        signatures = _with_minhash_signatures(
            deduplicated.select("term", "first.*", "pattern", "last"),
            n_bands * max(_BAND_LENGTHS),
        )
        buckets = {
            f"buckets_{band_length}": _lsh_buckets(n_bands, band_length)
            for band_length in _BAND_LENGTHS
        }
        distinct_patterns = stage(signatures.withColumns(buckets).drop("signature"))
        n_pools = F.ceil(F.count("*") * n_bands / (tile_size * _POOL_FRACTION)).alias(
            "n_pools"
        )
        with_pool_counts = join_aggregate(
            distinct_patterns, distinct_patterns.groupBy("term").agg(n_pools), ["term"]
        )

        matches, early_stop_threshold = (
            stage(_match_duplicate_patterns(patterns, distinct_patterns)),
            1.0,
        )
        for band_length in _BAND_LENGTHS:
            entries = (
                with_pool_counts.join(matches, VOTING_KEY, "left")
                .withColumn(
                    "is_open", F.zeroifnull("similarity") < early_stop_threshold
                )
                .withColumn("bucket", F.explode(f"buckets_{band_length}"))
                .withColumn("pool", F.pmod("bucket", "n_pools"))
            )
            new_matches = _search_candidate_pools(entries, tile_size).where(
                F.col("similarity") >= threshold
            )
            matches = stage(
                top_k_per_group(
                    new_matches.unionByName(matches), VOTING_KEY, match_order
                ).drop("position")
            )
            # This pass would very likely have found any match that exceeds this threshold by the tolerance.
            early_stop_threshold = (-math.log(1 - _TARGET_RECALL) / n_bands) ** (
                1 / band_length
            ) - tolerance
        return materialize(matches)
