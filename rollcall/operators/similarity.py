"""Pairwise voting similarity between members and between clubs.

A self-join of ballots would produce one row per member pair and voting. Instead, each task multiplies
a tile of the voting matrix by its transpose and emits one row of counts per pair.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rollcall.functions.labels import ABSTAIN, NO, YES, is_cast
from rollcall.functions.measures import pct
from rollcall.operators.lines import filter_named_clubs, filter_rebellions
from rollcall.operators.packing import BLOCK_BITS, pack_bitmaps, unpack_bitmaps
from rollcall.operators.skew import top_k_per_group, join_aggregate
from rollcall.operators.tiles import (
    CHOICE_CODES,
    DEFAULT_TILE_SIZE,
    TileSize,
    choice_code,
    explode_range,
    build_group_result,
    has_multiple_tiles,
    compute_tile_grids,
    unpack_tile,
    with_tiles,
)
from rollcall.schemas import BIGINT, MEMBER_KEY, VOTING_KEY, struct_of
from rollcall.sources.scratch import materialize

MIN_SHARED_VOTINGS = 20

_COUNT_COLUMNS = ("n_shared", "n_same", "n_opposed")
# Batch size that keeps float32 matrix products small and exact.
_VOTINGS_PER_PRODUCT = 4096

_PRODUCT_ROW_SCHEMA = struct_of(
    mp_id=BIGINT,
    squared_length=BIGINT,
    cells=ArrayType(struct_of(other=BIGINT, product=BIGINT)),
)


def _compute_count_matrices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the three ``_COUNT_COLUMNS`` for every column of one choice-code matrix against every column of another."""
    counts = np.zeros((len(_COUNT_COLUMNS), left.shape[1], right.shape[1]), np.int64)
    for start in range(0, len(left), _VOTINGS_PER_PRODUCT):
        batch = slice(start, start + _VOTINGS_PER_PRODUCT)
        a, b = (
            {
                choice: (matrix[batch] == code).astype(np.float32)
                for choice, code in CHOICE_CODES.items()
            }
            for matrix in (left, right)
        )
        shared = sum(a.values()).T @ sum(b.values())
        same = a[YES].T @ b[YES] + a[NO].T @ b[NO] + a[ABSTAIN].T @ b[ABSTAIN]
        opposed = a[YES].T @ b[NO] + a[NO].T @ b[YES]
        counts += np.array([shared, same, opposed], np.int64)
    return counts


def _count_pairs_in_tile(tile: pa.Table, group: Sequence[str]) -> pa.Table:
    low_panel = tile["low_panel"][0]
    high_panel = tile["high_panel"][0]
    ballots = unpack_tile(tile)
    member_ids = ballots.member_ids
    matrix = ballots.matrix()
    panels = tile["panel"].to_numpy()
    id_block = tile["id_block"].to_numpy()
    left_mask, right_mask = (
        np.isin(member_ids >> BLOCK_BITS, id_block[panels == panel.as_py()])
        for panel in (low_panel, high_panel)
    )
    counts = _compute_count_matrices(matrix[:, left_mask], matrix[:, right_mask])
    i, j = np.nonzero(np.triu(counts[0]) if low_panel == high_panel else counts[0])
    left_ids = member_ids[left_mask][i]
    right_ids = member_ids[right_mask][j]
    pairs = {
        "mp_a": np.minimum(left_ids, right_ids),
        "mp_b": np.maximum(left_ids, right_ids),
    }
    return build_group_result(
        tile, group, **pairs, **dict(zip(_COUNT_COLUMNS, counts[:, i, j]))
    )


def _count_pairs_by_tile(tiled: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute pair counts within each slice, comparing every panel with itself and with every other panel."""
    panel_pairs = tiled.withColumn("partner", explode_range("n_panels"))
    tiles = panel_pairs.select(
        *group,
        "slice",
        F.least("panel", "partner").alias("low_panel"),
        F.greatest("panel", "partner").alias("high_panel"),
        "panel",
        "sitting",
        "vote_id",
        "id_block",
        "id_bits",
        choice_code(F.col("vote")).alias("code"),
    )
    pair_schema = struct_of(**dict.fromkeys(("mp_a", "mp_b", *_COUNT_COLUMNS), BIGINT))
    return tiles.groupBy(*group, "slice", "low_panel", "high_panel").applyInArrow(
        lambda tile: _count_pairs_in_tile(tile, group),
        StructType([*tiled.select(*group).schema, *pair_schema]),
    )


def _sum_tile_counts(tiled: DataFrame, group: Sequence[str]) -> DataFrame:
    partial_counts = _count_pairs_by_tile(tiled, group).groupBy(*group, "mp_a", "mp_b")
    return partial_counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def compute_pair_counts(
    choices: DataFrame,
    group: Sequence[str] = ("term",),
    size: TileSize = DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Count the shared votings of each member pair (``mp_a`` <= ``mp_b``) in a group, omitting pairs with none.

    ``n_same`` counts identical choices and ``n_opposed`` counts YES against NO. Self-pairs are
    included and give each member's own number of choices.
    """
    tiled = with_tiles(choices, compute_tile_grids(choices, group, size), group)
    # Counts for single-tile groups are already final and need no further shuffle.
    final_counts = _count_pairs_by_tile(tiled.filter(~has_multiple_tiles()), group)
    return final_counts.unionByName(
        _sum_tile_counts(tiled.filter(has_multiple_tiles()), group)
    )


def _tile_to_product_rows(tile: pa.Table, group: Sequence[str]) -> pa.Table:
    ballots = unpack_tile(tile)
    member_ids = ballots.member_ids
    matrix = ballots.matrix()
    shared, same, opposed = _compute_count_matrices(matrix, matrix)
    products = same - opposed
    i, j = np.nonzero(shared)
    row_offsets = np.searchsorted(i, np.arange(len(member_ids) + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [member_ids[j], products[i, j]], ["other", "product"]
    )
    cells = pa.ListArray.from_arrays(row_offsets, entries)
    return build_group_result(
        tile,
        group,
        mp_id=member_ids,
        squared_length=products.diagonal().copy(),
        cells=cells,
    )


def _pairs_to_product_rows(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    mp_id, mp_a, mp_b = map(F.col, ("mp_id", "mp_a", "mp_b"))
    product = F.col("n_same") - F.col("n_opposed")
    cell = F.struct(
        F.when(mp_id == mp_a, mp_b).otherwise(mp_a).alias("other"),
        product.alias("product"),
    )
    squared_length = F.max(F.when(mp_a == mp_b, product)).alias("squared_length")
    symmetric_pairs = pairs.withColumn(
        "mp_id",
        F.explode(F.when(mp_a == mp_b, F.array(mp_a)).otherwise(F.array(mp_a, mp_b))),
    )
    return symmetric_pairs.groupBy(*group, mp_id).agg(
        squared_length, F.collect_list(cell).alias("cells")
    )


def compute_product_rows(
    choices: DataFrame,
    group: Sequence[str] = ("term",),
    size: TileSize = DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Compute the symmetric matrix ``n_same - n_opposed`` (see :func:`compute_pair_counts`), one row per member.

    ``cells`` holds the ``product`` with every ``other`` member, and ``squared_length`` is the diagonal entry.
    Single-tile groups emit their final rows directly, so their pairs are never exploded, shuffled or sorted.
    """
    tiled = with_tiles(choices, compute_tile_grids(choices, group, size), group)
    code = choice_code(F.col("vote")).alias("code")
    tiles = tiled.filter(~has_multiple_tiles()).select(
        *group, "sitting", "vote_id", "id_block", "id_bits", code
    )
    schema = StructType([*tiled.select(*group).schema, *_PRODUCT_ROW_SCHEMA])
    final_rows = tiles.groupBy(*group).applyInArrow(
        lambda tile: _tile_to_product_rows(tile, group), schema
    )
    return final_rows.unionByName(
        _pairs_to_product_rows(
            _sum_tile_counts(tiled.filter(has_multiple_tiles()), group), group
        )
    )


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Drop the rows that pair a member with themselves."""
    return pairs.filter(F.col("mp_a") < F.col("mp_b"))


def compute_member_similarity(pairs: DataFrame) -> DataFrame:
    """Compute the percentage of matching votes for each member pair in a term, from :func:`compute_pair_counts`."""
    return (
        drop_self_pairs(pairs)
        .drop("n_opposed")
        .withColumn("similarity_pct", pct(F.col("n_same"), F.col("n_shared")))
    )


def find_nearest_neighbours(
    pairs: DataFrame, k: int = 5, min_shared: int = MIN_SHARED_VOTINGS
) -> DataFrame:
    """Return each member's ``k`` nearest neighbours among members with at least ``min_shared`` votings in common."""
    directed_pairs = F.create_map("mp_a", "mp_b", "mp_b", "mp_a")
    candidates = (
        drop_self_pairs(pairs)
        .filter(F.col("n_shared") >= min_shared)
        .select(
            "term",
            F.explode(directed_pairs).alias("mp_id", "neighbour_id"),
            "n_shared",
            "n_same",
        )
        .withColumn("similarity", F.col("n_same") / F.col("n_shared"))
    )
    neighbours = top_k_per_group(
        candidates,
        MEMBER_KEY,
        [F.desc("similarity"), F.desc("n_shared"), "neighbour_id"],
        k,
    )
    return neighbours.select(
        *MEMBER_KEY, "position", "neighbour_id", "n_shared", "similarity"
    )


def nearest_members(
    pairs: DataFrame, mps: DataFrame, k: int = 5, min_shared: int = MIN_SHARED_VOTINGS
) -> DataFrame:
    """Return :func:`find_nearest_neighbours` with a ``same_club`` flag, null if either member has no roster club."""
    neighbours = find_nearest_neighbours(pairs, k, min_shared)
    clubs = mps.select(*MEMBER_KEY, "club").distinct()
    return (
        neighbours.join(clubs, MEMBER_KEY, "left")
        .join(
            clubs.toDF("term", "neighbour_id", "neighbour_club"),
            ["term", "neighbour_id"],
            "left",
        )
        .select(
            *neighbours.columns,
            (F.col("club") == F.col("neighbour_club")).alias("same_club"),
        )
    )


def compute_club_agreement_matrix(party_lines: DataFrame) -> DataFrame:
    """Compute how often each pair of clubs in a term had the same or opposite simple party lines.

    Each club gets a surrogate ID and is treated as a single member whose ballot is the party line.
    """
    lines = filter_named_clubs(party_lines).select(
        *VOTING_KEY, "club", F.col("party_line_simple").alias("vote")
    )
    lines = materialize(lines.filter(is_cast(F.col("vote"))))
    clubs = lines.select("term", "club").distinct()
    club_ids = materialize(
        clubs.withColumn(
            "mp_id", F.row_number().over(Window.partitionBy("term").orderBy("club"))
        )
    )
    pairs = drop_self_pairs(
        compute_pair_counts(
            pack_bitmaps(lines.join(club_ids, ["term", "club"]).drop("club"))
        )
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            club_ids.toDF("term", f"club_{side}", f"mp_{side}"), ["term", f"mp_{side}"]
        )
    agreement = pct(F.col("n_same"), F.col("n_shared"))
    return pairs.select(
        "term", "club_a", "club_b", *_COUNT_COLUMNS, agreement.alias("agreement_pct")
    )


def find_co_rebellion_pairs(
    ballots_with_lines: DataFrame, min_co_rebellions: int = 2
) -> DataFrame:
    """Find same-club pairs who repeatedly broke the strict party line in the same votings, with their Jaccard index."""
    club_key = ["term", "club"]
    rebellions = materialize(
        filter_rebellions(ballots_with_lines).select(
            *VOTING_KEY, "club", "vote", "id_block", "id_bits"
        )
    )
    pairs = drop_self_pairs(compute_pair_counts(rebellions, club_key)).filter(
        F.col("n_shared") >= min_co_rebellions
    )
    totals = unpack_bitmaps(rebellions).groupBy(*club_key, "mp_id").count()
    for side in ("a", "b"):
        pairs = join_aggregate(
            pairs,
            totals.toDF(*club_key, f"mp_{side}", f"n_{side}"),
            [*club_key, f"mp_{side}"],
        )
    n_shared = F.col("n_shared")
    jaccard = n_shared / (F.col("n_a") + F.col("n_b") - n_shared)
    return pairs.select(
        *club_key,
        "mp_a",
        "mp_b",
        n_shared.alias("n_together"),
        "n_a",
        "n_b",
        jaccard.alias("jaccard"),
    )
