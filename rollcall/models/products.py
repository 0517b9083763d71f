"""Run an iterative method on each group's Gram matrix, with results independent of partitioning.

A method is a matrix-free generator. It takes the members' squared vector lengths, yields blocks of integer
vectors, receives the product of the matrix and each block, and returns its result columns.

Matrices within the cell limit are solved in a single task. Larger ones are partitioned into row strips that
are multiplied in parallel on each iteration, while the method holds only vectors. Integer products are exact,
so the method takes identical steps on both paths.
"""

from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from rollcall.operators.skew import dispatch_by_group_size
from rollcall.operators.tiles import explode_range, build_group_result
from rollcall.schemas import BIGINT, struct_of
from rollcall.sources.scratch import materialize, staging

# Fits the Gram matrix of 2,000 members (32 MB).
MAX_CELLS_PER_TASK = 4_000_000

IterativeMethod = Callable[
    [np.ndarray], Generator[np.ndarray, np.ndarray, dict[str, np.ndarray]]
]

_ENTRIES_SCHEMA = struct_of(entries=ArrayType(BIGINT))


def _block_to_list_array(block: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(block.ravel(), block.shape[1]).cast(
        pa.list_(pa.int64())
    )


def _rows_to_block(rows: pa.Table) -> np.ndarray:
    return rows["entries"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _to_dense_matrix(rows: pa.Table, member_ids: np.ndarray) -> np.ndarray:
    """Convert sparse rows to a dense matrix with one column per member. ``member_ids`` must be sorted."""
    cells = rows["cells"].combine_chunks()
    other_ids, products = (field.to_numpy() for field in cells.flatten().flatten())
    matrix = np.zeros((len(rows), len(member_ids)), np.int64)
    matrix[
        cells.value_parent_indices().to_numpy(), np.searchsorted(member_ids, other_ids)
    ] = products
    return matrix


@dataclass(frozen=True)
class _Solver:
    group: list[str]
    method: IterativeMethod
    results: StructType

    def _per_member(self, df: DataFrame, *schemas: StructType) -> StructType:
        return StructType(
            [
                *df.select(*self.group, "mp_id").schema,
                *(field for schema in schemas for field in schema),
            ]
        )

    def in_task(self, matrix_rows: DataFrame) -> DataFrame:
        def solve(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("mp_id")
            matrix = _to_dense_matrix(rows, rows["mp_id"].to_numpy())
            generator = self.method(rows["squared_length"].to_numpy())
            try:
                block = next(generator)
                while True:
                    block = generator.send(matrix @ block)
            except StopIteration as stop:
                return build_group_result(
                    rows, self.group, mp_id=rows["mp_id"], **stop.value
                )

        return matrix_rows.groupBy(self.group).applyInArrow(
            solve, self._per_member(matrix_rows, self.results)
        )

    def _advance(self, history: DataFrame) -> DataFrame:
        """Replay the method on the products of all previous iterations, returning its next ``entries`` or final results."""
        fields = to_arrow_schema(StructType([*_ENTRIES_SCHEMA, *self.results]))

        def replay(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("mp_id")
            iterations = rows["round"].to_numpy()
            length_rows, *product_tables = (
                rows.filter(iterations == iteration)
                for iteration in np.unique(iterations)
            )
            generator = self.method(_rows_to_block(length_rows)[:, 0])
            try:
                block = next(generator)
                for products in product_tables:
                    block = generator.send(_rows_to_block(products))
                outputs = {"entries": _block_to_list_array(block)}
            except StopIteration as stop:
                outputs = stop.value
            columns = {
                field.name: pa.nulls(len(length_rows), field.type) for field in fields
            } | outputs
            return build_group_result(
                rows, self.group, mp_id=length_rows["mp_id"], **columns
            )

        return history.groupBy(self.group).applyInArrow(
            replay, self._per_member(history, _ENTRIES_SCHEMA, self.results)
        )

    def _multiply(self, strips: DataFrame, blocks: DataFrame) -> DataFrame:
        def multiply(strip: pa.Table, block: pa.Table) -> pa.Table:
            if not len(strip) or not len(block):
                return block.select([*self.group, "mp_id", "entries"]).slice(0, 0)
            block = block.sort_by("mp_id")
            products = _to_dense_matrix(
                strip, block["mp_id"].to_numpy()
            ) @ _rows_to_block(block)
            return build_group_result(
                strip,
                self.group,
                mp_id=strip["mp_id"],
                entries=_block_to_list_array(products),
            )

        cogrouped = strips.groupBy(*self.group, "strip").cogroup(
            blocks.groupBy(*self.group, "strip")
        )
        return cogrouped.applyInArrow(
            multiply, self._per_member(strips, _ENTRIES_SCHEMA)
        )

    def by_strips(self, matrix_rows: DataFrame, max_cells: int) -> DataFrame:
        member_key = [*self.group, "mp_id"]
        n_strips = F.ceil(F.count("*") * F.count("*") / max_cells)
        with staging(matrix_rows.sparkSession) as stage:
            strip_counts = stage(
                matrix_rows.groupBy(self.group).agg(
                    F.least(n_strips, F.count("*")).alias("n_strips")
                )
            )
            strip_id = F.pmod(F.xxhash64("mp_id"), "n_strips")
            strips = stage(
                matrix_rows.join(strip_counts, self.group).withColumn("strip", strip_id)
            )
            history = matrix_rows.select(
                *member_key,
                F.array("squared_length").alias("entries"),
                F.lit(0).alias("round"),
            )
            for iteration in count(1):
                state = stage(self._advance(history))
                pending = state.where(F.isnotnull("entries")).select(
                    *member_key, "entries"
                )
                if pending.isEmpty():
                    return materialize(state.drop("entries"))
                blocks = pending.join(strip_counts, self.group).withColumn(
                    "strip", explode_range("n_strips")
                )
                history = history.union(
                    stage(
                        self._multiply(strips, blocks).withColumn(
                            "round", F.lit(iteration)
                        )
                    )
                )


def solve_groups(
    matrix_rows: DataFrame,
    group: Sequence[str],
    method: IterativeMethod,
    result_schema: StructType,
    max_cells_in_task: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Run ``method`` on each group's ``squared_length`` and ``cells`` columns, returning one result row per member."""
    solver = _Solver(list(group), method, result_schema)
    return dispatch_by_group_size(
        matrix_rows,
        group,
        F.count("*") * F.count("*") <= max_cells_in_task,
        solver.in_task,
        lambda large_groups: solver.by_strips(large_groups, max_cells_in_task),
    )
