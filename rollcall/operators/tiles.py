"""Partition each group's votings-by-members matrix into tiles that fit in one task.

Votings are hash-partitioned into slices and members into panels, with counts based on the group's measured
size. A typical term is a single tile; one with very many votings or members is distributed over many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.labels import CHOICES
from rollcall.operators.packing import BLOCK_BITS, BLOCK_SIZE
from rollcall.operators.skew import join_aggregate

# Integer encoding of choices in a matrix. 0 means no choice.
CHOICE_CODES = {choice: code for code, choice in enumerate(CHOICES, start=1)}


@dataclass(frozen=True)
class TileSize:
    """Approximate number of members per panel and of packed rows per slice of a panel."""

    members: int = 1024
    rows: int = 32_768


DEFAULT_TILE_SIZE = TileSize()


def choice_code(vote: Column) -> Column:
    """Encode a vote label as its ``CHOICE_CODES`` value, or 0 if the label is not a choice."""
    return F.array_position(F.lit(list(CHOICES)), vote).cast("tinyint")


def has_multiple_tiles() -> Column:
    """Return whether a row's group has more than one tile."""
    return F.col("n_slices") * F.col("n_panels") > 1


def compute_tile_grids(
    packed: DataFrame, group: Sequence[str], size: TileSize
) -> DataFrame:
    """Compute ``n_slices`` and ``n_panels`` for every group that needs more than one tile."""
    block_stats = packed.groupBy(*group, "id_block").agg(
        F.bit_count(F.bit_or("id_bits")).alias("n_members"),
        F.count("*").alias("n_rows"),
    )
    n_panels = F.ceil(F.sum("n_members") / size.members)
    grids = block_stats.groupBy(*group).agg(
        n_panels.alias("n_panels"),
        F.ceil(F.sum("n_rows") / n_panels / size.rows).alias("n_slices"),
    )
    return grids.filter(has_multiple_tiles())


def with_grid(rows: DataFrame, grids: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add the ``n_slices`` and ``n_panels`` of each row's group."""
    return join_aggregate(rows, grids, group, "left").fillna(
        1, ["n_panels", "n_slices"]
    )


def panel_index(id_block: Column) -> Column:
    """Return the index of the panel that a block of member IDs hashes to."""
    return F.pmod(F.xxhash64(id_block), "n_panels")


def explode_range(count_col: str) -> Column:
    """Generate one row per integer from 0 up to, but excluding, the value of ``count_col``."""
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def with_tiles(packed: DataFrame, grids: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add each packed row's ``slice`` and ``panel``, and its group's ``n_slices`` and ``n_panels``."""
    tile_cols = {
        "slice": F.pmod(F.xxhash64("sitting", "vote_id"), "n_slices"),
        "panel": panel_index(F.col("id_block")),
    }
    return with_grid(packed, grids, group).withColumns(tile_cols)


def bitmaps_to_bool_matrix(id_bits: np.ndarray) -> np.ndarray:
    """Unpack bitmaps into a boolean matrix with one row per bitmap and one column per bit."""
    as_bytes = np.ascontiguousarray(id_bits, dtype="<i8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, BLOCK_SIZE).view(bool)


class UnpackedTile(NamedTuple):
    """A tile's sorted ``member_ids``, plus each ballot's packed row index, matrix coordinates and choice code."""

    member_ids: np.ndarray
    row: np.ndarray
    voting: np.ndarray
    member: np.ndarray
    code: np.ndarray

    def matrix(self) -> np.ndarray:
        """Return a dense matrix of choice codes, with one row per voting and one column per member."""
        matrix = np.zeros((self.voting.max() + 1, len(self.member_ids)), np.int8)
        matrix[self.voting, self.member] = self.code
        return matrix


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def unpack_tile(tile: pa.Table) -> UnpackedTile:
    """Unpack a tile's packed rows into individual ballots. The tile must have a ``code`` column."""
    sitting, vote_id, id_block, id_bits, code = (
        tile[name].to_numpy()
        for name in ("sitting", "vote_id", "id_block", "id_bits", "code")
    )
    voting_idx = _dense_ranks(_dense_ranks(sitting) * len(tile) + _dense_ranks(vote_id))
    row_idx, bit_idx = np.nonzero(bitmaps_to_bool_matrix(id_bits))
    member_ids, member_idx = np.unique(
        (id_block[row_idx] << BLOCK_BITS) + bit_idx, return_inverse=True
    )
    return UnpackedTile(
        member_ids, row_idx, voting_idx[row_idx], member_idx, code[row_idx]
    )


def build_group_result(
    rows: pa.Table, group: Sequence[str], **columns: np.ndarray
) -> pa.Table:
    """Build a task's result table: the group key shared by all input ``rows``, followed by ``columns``."""
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {**{name: pa.repeat(rows[name][0], n_rows) for name in group}, **columns}
    )
