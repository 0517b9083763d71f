"""Filter rows by key, avoiding a shuffle of their text where possible.

The deduplication operators work on small fingerprints and then need the text of only a minority of
documents. The keys are packed into bitmaps that each cover 64 consecutive integers. If the bitmap count is
within the broadcast limit, a broadcast join filters the scan in place; otherwise a shuffle join is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small
from rollcall.sources.scratch import Stage, materialize


def _block_and_bit(key_cols: list[Column]) -> tuple[list[Column], Column]:
    *prefix_cols, int_col = key_cols
    return [*prefix_cols, F.shiftright(int_col.cast("bigint"), 6)], int_col.bitwiseAND(
        63
    ).cast("int")


class KeySet:
    """A materialized set of keys stored as bitmaps. Key columns should be small, and the last must be an integer."""

    def __init__(
        self,
        keys: DataFrame,
        stage: Stage = materialize,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        block_cols, bit = _block_and_bit([F.col(name) for name in keys.columns])
        self._names = [f"block_{index}" for index in range(len(block_cols))]
        bits = F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        ).alias("bits")
        bitmaps = (
            keys.dropna()
            .groupBy([col.alias(name) for col, name in zip(block_cols, self._names)])
            .agg(bits)
        )
        self._bitmaps = broadcast_if_small(stage(bitmaps), max_broadcast_rows)

    def _join(self, df: DataFrame, key_cols: list[Column], how: str) -> DataFrame:
        block_cols, bit = _block_and_bit(key_cols)
        block_conditions = [
            col == self._bitmaps[name]
            for col, name in zip(block_cols, self._names, strict=True)
        ]
        return df.join(
            self._bitmaps,
            [*block_conditions, F.getbit(self._bitmaps["bits"], bit) == 1],
            how,
        )

    def select(self, df: DataFrame, *key_cols: Column) -> DataFrame:
        """Return the rows whose key is in the set (left semi join)."""
        return self._join(df, list(key_cols), "left_semi")

    def reject(self, df: DataFrame, *key_cols: Column) -> DataFrame:
        """Return the rows whose key is null or not in the set (left anti join)."""
        return self._join(df, list(key_cols), "left_anti")
