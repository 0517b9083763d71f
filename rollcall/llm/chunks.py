"""Run numpy code over Arrow batches in small chunks, so that a task's memory does not depend on the batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.llm.columns import columns_except

# The arrays that are derived from this much text stay in the processor's cache.
CHUNK_BYTES = 2**18
# What a row counts for beside its content, which bounds the number of rows in a chunk.
ROW_BYTES = 256

ComputeFn = Callable[[pa.RecordBatch], Sequence]


def _row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), ROW_BYTES)
    for values in batch.columns:
        if pa.types.is_list(values.type):
            sizes += pc.list_value_length(values).fill_null(0).to_numpy()
        elif values.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(values).fill_null(0).to_numpy()
    return sizes


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of at most ``max_bytes``. A larger row is a slice of its own and is never cut."""
    edges = lengths_to_offsets(_row_sizes(batch))
    start = 0
    while start < len(batch):
        stop = max(
            start + 1, np.searchsorted(edges, edges[start] + max_bytes, "right") - 1
        )
        yield batch.slice(start, stop - start)
        start = stop


def _process_batches(
    batches: Iterable[pa.RecordBatch],
    compute: ComputeFn,
    schema: pa.Schema,
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch(batch, max_bytes):
            typed = [
                (
                    values.cast(field.type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, field.type)
                )
                for values, field in zip(compute(chunk), schema, strict=True)
            ]
            yield pa.record_batch(typed, schema=schema)
    # The worker outlives the task, and should not hold on to memory while other stages need it.
    pa.default_memory_pool().release_unused()


def map_chunks(
    rows: DataFrame, compute: ComputeFn, schema: str, max_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Replace each chunk of ``rows`` by any number of rows, whose columns ``compute`` returns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: _process_batches(batches, compute, arrow_schema, max_bytes),
        schema,
    )


def with_computed_columns(
    rows: DataFrame,
    inputs: dict[str, Column],
    compute: ComputeFn,
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from the ``inputs`` of each row, replacing any of the same name.

    Only the inputs travel to Python, and nothing is shuffled.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in _process_batches(
            map(pa.RecordBatch.from_struct_array, batches),
            compute,
            arrow_schema,
            max_bytes,
        ):
            yield result.to_struct_array()

    computed = apply(F.struct(*(value.alias(name) for name, value in inputs.items())))
    # Behind a generator the function runs once, even if a later filter tests its result.
    return rows.select(*columns_except(rows, fields.names), F.inline(F.array(computed)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive segments of these lengths: its segment, and its place in it."""
    segment = np.repeat(np.arange(len(lengths)), lengths)
    return segment, np.arange(len(segment)) - lengths_to_offsets(lengths)[segment]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two neighbouring bounds; 0 for an empty segment."""
    return np.diff(lengths_to_offsets(values)[bounds])


def to_list_array(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The values between each two neighbouring bounds, as one list each."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
