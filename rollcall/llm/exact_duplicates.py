"""Exact deduplication with stateful streaming, using only built-in functions.

Documents arrive as immutable Parquet files. For each digest, a RocksDB state store with no TTL holds the
id and locator (file and row index) of the first document seen. A later document with the same digest is
a hit. Its text is compared with the text at the stored locator, so a hash collision never merges
different texts. No text is kept in state, and only the texts needed to verify hits are joined.

Texts are compared after ASCII lowercasing, and null is treated as an empty string.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.llm.columns import ascii_lower, quoted_col, text_or_empty
from rollcall.llm.key_sets import KeySet
from rollcall.operators.skew import join_aggregate
from rollcall.session import ROCKSDB_STATE_STORE_SETTINGS, temporary_settings
from rollcall.sources import files
from rollcall.sources.inputs import stream_parquet
from rollcall.sources.scratch import Stage, create_scratch_folder, staging

_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_LOG_SCHEMA = f"doc_id bigint, locator {_LOCATOR_TYPE}, digest binary, first_id bigint, is_hit boolean, colliding_text string"
# Keeping state stores loaded only benefits later batches, so single-batch runs unload on commit to free memory.
_SINGLE_BATCH_STATE_CONF = ROCKSDB_STATE_STORE_SETTINGS | {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true"
}


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 hash of ``text``. This is the default digest."""
    return F.unhex(F.sha2(text, 256))


def _row_locator(scan: DataFrame) -> Column:
    metadata = scan.metadataColumn("_metadata")
    # Normalize the URI: Spark formats an empty authority in two ways, depending on how it discovered the file.
    file = F.replace(metadata["file_path"], F.lit(":///"), F.lit(":/"))
    return F.struct(file.alias("file"), metadata["row_index"].alias("row"))


def _compact_locator_key(locator: Column) -> list[Column]:
    return [F.unhex(F.md5(locator["file"])).alias("file"), locator["row"].alias("row")]


@dataclass(frozen=True)
class DuplicateIndex:
    """Persistent deduplication state for the Parquet file or directory ``source``, stored in ``work_dir``."""

    spark: SparkSession
    source: str
    work_dir: str
    id_column: str = "doc_id"
    text_column: str = "text"
    digest: Callable[[Column], Column] = sha256

    @cached_property
    def _schema(self) -> StructType:
        source_schema = self.spark.read.parquet(self.source).schema
        return StructType(
            [source_schema[self.id_column], source_schema[self.text_column]]
        )

    def catch_up(self, files_per_batch: int | None = None) -> "DuplicateIndex":
        """Process files added since the last call. If interrupted, call again to resume from the checkpoint."""
        files.make_folder(self.spark, f"{self.work_dir}/log")
        scan = stream_parquet(self.spark, self.source, self._schema, files_per_batch)
        doc_id = quoted_col(scan, self.id_column).cast("bigint")
        text = text_or_empty(quoted_col(scan, self.text_column))
        entry = F.struct(
            F.current_timestamp().alias("seen"),
            doc_id.alias("doc_id"),
            _row_locator(scan).alias("locator"),
        )
        # Both branches of the union reuse this shuffle, so each text is scanned and hashed only once.
        incoming = scan.select(
            self.digest(ascii_lower(text)).alias("digest"), entry.alias("own")
        ).repartition("own")
        state = incoming.groupBy("digest").agg(F.min("own").alias("first"))
        writer = (
            incoming.unionByName(state, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .foreachBatch(self._log_batch)
            .option("checkpointLocation", f"{self.work_dir}/state")
            .trigger(availableNow=True)
        )
        with temporary_settings(
            self.spark,
            (
                ROCKSDB_STATE_STORE_SETTINGS
                if files_per_batch
                else _SINGLE_BATCH_STATE_CONF
            ),
        ):
            query = writer.start()
        query.awaitTermination()
        return self

    def _texts_at(self, locators: DataFrame, stage: Stage) -> DataFrame:
        """Read the ``text`` at each ``locator``, scanning only the referenced files and collecting only their paths."""
        uris = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        scan = self.spark.read.schema(self._schema).parquet(
            *(files.escape_glob(unquote(uri)) for uri in uris)
        )
        texts = scan.select(
            _row_locator(scan), text_or_empty(quoted_col(scan, self.text_column))
        ).toDF("locator", "text")
        locator_keys = KeySet(
            locators.select(_compact_locator_key(F.col("locator"))), stage
        )
        return locator_keys.select(texts, *_compact_locator_key(texts["locator"]))

    def _check_bytes(self, hits: DataFrame, stage: Stage) -> DataFrame:
        """Add ``colliding_text`` to each hit: null for a true duplicate, the lowercased text for a hash collision."""
        locators = hits.select(
            F.explode(F.array("locator", "first_locator")).alias("locator")
        )
        texts = stage(self._texts_at(locators, stage))
        text_pairs = hits.join(texts, "locator").join(
            texts.toDF("first_locator", "first_text"), "first_locator"
        )
        text = F.col("text")
        first_text = F.col("first_text")
        is_collision = (text != first_text) & (
            ascii_lower(text) != ascii_lower(first_text)
        )
        return text_pairs.select(
            *hits.columns,
            F.when(is_collision, ascii_lower(text)).alias("colliding_text"),
        )

    def _log_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Log each incoming document with the state for its digest. Batch writes are atomic and idempotent."""
        batch_dir = f"{self.work_dir}/log/{batch_id}"
        with staging(self.spark) as stage:
            # Materialize the batch even if it is already logged, so the state store is updated.
            staged_batch = stage(batch)
            if files.exists(self.spark, batch_dir):
                return
            incoming = staged_batch.filter(F.isnotnull("own")).select(
                "digest", "own.doc_id", "own.locator"
            )
            state = staged_batch.filter(F.isnull("own")).select(
                "digest", "first.doc_id", "first.locator"
            )
            matched = stage(
                incoming.join(
                    state.toDF("digest", "first_id", "first_locator"), "digest"
                )
            )
            matched = matched.withColumn(
                "is_hit", F.col("locator") != F.col("first_locator")
            )
            entries, hits = matched.filter(~F.col("is_hit")), matched.filter("is_hit")
            if not hits.isEmpty():
                entries = entries.unionByName(
                    self._check_bytes(hits, stage), allowMissingColumns=True
                )
            attempt_dir = f"{self.work_dir}/attempts/{uuid.uuid4().hex}"
            entries.drop("first_locator").write.parquet(attempt_dir)
        files.publish_atomically(self.spark, attempt_dir, batch_dir)

    def log(self) -> DataFrame:
        """Return one row per processed document. ``is_hit`` is false for the first document with each digest."""
        return self.spark.read.schema(_LOG_SCHEMA).parquet(
            f"{self.work_dir}/log", recursiveFileLookup=True
        )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per processed row.

        Each duplicate group keeps exactly one row, the one with the largest id. Null ids rank lowest,
        and ties go to the last row by file and row index. Repeated rows each count towards
        ``group_size``. Only the id and text columns are read, and an empty source returns no rows.
        """
        entries = self.log().withColumn("text", F.struct("digest", "colliding_text"))
        canonical_row = F.max(F.struct("doc_id", "locator")).alias("keeper")
        groups = entries.groupBy("text").agg(
            canonical_row, F.count("*").alias("group_size")
        )
        return join_aggregate(entries, groups, ["text"]).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "text.digest",
            "locator",
        )

    def kept_rows(self) -> DataFrame:
        """Return the source rows with all columns, excluding the duplicates identified by :meth:`decisions`."""
        duplicate_keys = KeySet(
            self.decisions()
            .filter(~F.col("kept"))
            .select(_compact_locator_key(F.col("locator")))
        )
        scan = self.spark.read.parquet(self.source)
        with_locator = scan.select(
            F.struct("*").alias("document"), _row_locator(scan).alias("locator")
        )
        return duplicate_keys.reject(
            with_locator, *_compact_locator_key(with_locator["locator"])
        ).select("document.*")


def _committed_table_path(docs: DataFrame) -> str | None:
    """Return the table directory if ``docs`` is a full, unmodified scan of a committed Parquet table, else None."""
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        return None
    uris = set(docs.inputFiles())
    if not uris or not all(uri.endswith(".parquet") for uri in uris):
        return None
    table_dir = unquote(min(uris).rpartition("/")[0])
    if table_dir != files.escape_glob(table_dir) or not files.exists(
        docs.sparkSession, f"{table_dir}/_SUCCESS"
    ):
        return None
    table = docs.sparkSession.read.parquet(table_dir)
    return (
        table_dir
        if table.schema == docs.schema and set(table.inputFiles()) == uris
        else None
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate by text using the rules in :meth:`DuplicateIndex.decisions`, leaving the columns unchanged.

    The stream requires a file source. An unmodified scan of a table written by Spark is streamed in place;
    any other DataFrame is first written to the shared scratch directory.
    """
    work_dir = create_scratch_folder(docs.sparkSession, "exact-duplicates")
    source = _committed_table_path(docs)
    if source is None:
        source = f"{work_dir}/documents"
        docs.write.parquet(source)
    return (
        DuplicateIndex(
            docs.sparkSession, source, f"{work_dir}/index", id_column, text_column
        )
        .catch_up()
        .kept_rows()
    )
