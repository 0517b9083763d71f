"""Base classes for streaming tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollcall.plans.parallel import run_concurrently
from rollcall.schemas import VOTING_KEY
from rollcall.session import ROCKSDB_STATE_STORE_SETTINGS, temporary_settings
from rollcall.sources.scratch import Stage, staging
from rollcall.sources.tables import BucketedTable, Table

# A table that micro-batches append to, and the function that reduces its rows during compaction.
Sink = tuple[Table, Callable[[DataFrame], DataFrame]]


class LiveTable(ABC):
    """A table maintained by a streaming query, stored with its checkpoint in one shared directory.

    On restart, Spark replays the unfinished micro-batch, so :meth:`apply` must be idempotent.
    """

    schema: ClassVar[StructType]
    by_stretch: ClassVar[bool] = False
    output_mode: ClassVar[str] = "append"
    # Compaction interval in batches. Partitions with more than half this many small files are compacted.
    compact_every: ClassVar[int] = 16

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir
        self.table = Table(spark, f"{base_dir}/table", self.schema, self.by_stretch)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. By default, return the single input stream unchanged."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        """Apply one micro-batch to the table."""

    def stores(self, batch_id: int) -> list[Sink]:
        """Return the sinks to recover, and periodically compact, before a micro-batch."""
        return [(self.table, lambda df: df)]

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.table.read()

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``; without one, stop when caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_staged)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with temporary_settings(self.spark, ROCKSDB_STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the table."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _apply_staged(self, batch_df: DataFrame, batch_id: int) -> None:
        for table, compact_fn in self.stores(batch_id):
            table.recover()
            if (batch_id + 1) % self.compact_every == 0:
                table.compact(compact_fn, self.compact_every // 2)
        with staging(self.spark) as stage:
            self.apply(batch_df, batch_id, stage)


class LedgerTable(LiveTable):
    """A live table that recomputes the rows for each ``scope`` key that receives new data.

    Each batch is reduced to entries that are appended to a ledger. The ledger is Parquet, far smaller
    than one state-store key per ballot, and a batch reads only the partitions of the affected sittings.
    """

    ledger_schema: ClassVar[StructType]
    scope: ClassVar[list[str]] = VOTING_KEY
    by_stretch = True

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.ledger = BucketedTable.open(
            spark, f"{base_dir}/ledger", self.ledger_schema
        )

    @abstractmethod
    def entries(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the entries to persist in the ledger."""

    @abstractmethod
    def derive(self, entries_df: DataFrame) -> DataFrame:
        """Compute table rows from all entries of the affected ``scope`` keys. Duplicates must not change the result."""

    def stores(self, batch_id: int) -> list[Sink]:
        return [*super().stores(batch_id), (self.ledger, lambda df: df.distinct())]

    def apply(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        entries_df = stage(self.entries(batch_df))
        affected_keys_df = entries_df.select(self.scope)
        updates_df = self.derive(
            entries_df.unionByName(self.ledger.lookup(affected_keys_df))
        )
        run_concurrently(
            self.spark,
            [
                partial(self.table.merge, updates_df, affected_keys_df),
                partial(self.ledger.append, entries_df),
            ],
        )
