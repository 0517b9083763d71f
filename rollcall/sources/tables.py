"""Snappy Parquet tables partitioned by term, with updates that are safe to retry after an interruption."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rollcall.schemas import BIGINT, BINARY_FILE_SCHEMA, SITTING_KEY, struct_of
from rollcall.session import SMALL_SPLIT_SETTINGS, batched_listing, scan_with_settings
from rollcall.sources import files
from rollcall.sources.layout import (
    Terms,
    terms_to_partitions,
    cluster_by_term,
    filter_to_partitions,
    sitting_range,
)
from rollcall.sources.scratch import kept_on_error, staging

# Files below this size are candidates for compaction.
_SMALL_FILE_BYTES = 32 * 2**20
_N_BUCKETS = 256
_VERIFY_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def _column_statistics_options(schema: StructType) -> dict[str, str]:
    """Return write options that disable size statistics and string min/max, which is costly and prunes little."""
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    option_keys = [
        "parquet.size.statistics.enabled",
        *(f"parquet.column.statistics.enabled#{name}" for name in string_columns),
    ]
    return dict.fromkeys(option_keys, "false")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``df`` on all columns of ``keys_df``, using null-safe equality."""
    distinct_keys_df = keys_df.select(
        F.struct(*keys_df.columns).alias("matched_key")
    ).distinct()
    return df.join(
        distinct_keys_df, F.struct(*keys_df.columns) == F.col("matched_key"), how
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, so that it stays readable when it is empty.

    :param by_stretch: also partition each term by ranges of consecutive sittings. Updates
        rewrite whole partitions, so this keeps frequent small updates to a long term cheap.
    """

    spark: SparkSession
    path: str
    schema: StructType
    by_stretch: bool = False

    def exists(self) -> bool:
        """Return whether the table has been written, even if it has no rows."""
        return files.exists(self.spark, self.path)

    def read(self, terms: Terms | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``terms``. Return an empty DataFrame if it does not exist."""
        return self._read_in(
            None if terms is None else terms_to_partitions(self.spark, terms)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, scanning only the partitions that can contain them."""
        return self._lookup_in(self._scan("parquet", self.schema, None), keys_df)

    def overwrite(
        self, df: DataFrame, terms: Terms | None = None, clustered: bool = False
    ) -> None:
        """Overwrite the whole table, or only ``terms``, including those that have no rows in ``df``.

        :param clustered: the rows are already clustered by term and need no further shuffle.
        """
        if terms is None:
            self._write(df, "overwrite", "static", clustered)
        else:
            self.recover()
            partitions_df = terms_to_partitions(self.spark, terms)
            self._rebuild_folders(
                filter_to_partitions(df, partitions_df), partitions_df, clustered
            )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._write(df, "append", "static")

    def merge(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing rows that match ``keys_df``. Every row of ``df`` must match a key.

        Only partitions with a matching existing row are rewritten. All others are at most appended to.
        """
        self.recover()
        with staging(self.spark) as stage:
            existing_df = self._scan("parquet", self.schema, None)
            matched_partitions_df = (
                stage(self._folders_of(self._lookup_in(existing_df, keys_df)))
                if self.exists()
                else None
            )
            if matched_partitions_df is None or matched_partitions_df.isEmpty():
                self.append(df)
                return
            df = stage(self._with_partition_columns(df.to(self.schema)))
            unchanged_df = _filter_by_keys(
                filter_to_partitions(existing_df, matched_partitions_df).select(
                    self.schema.names
                ),
                keys_df,
                "left_anti",
            )
            self.append(
                df.join(matched_partitions_df, self._partition_columns, "left_anti")
            )
            self._swap(
                unchanged_df.unionByName(
                    filter_to_partitions(df, matched_partitions_df).select(
                        self.schema.names
                    )
                ),
                matched_partitions_df,
            )

    def compact(
        self, compact_fn: Callable[[DataFrame], DataFrame], max_small_files: int
    ) -> None:
        """Rewrite partitions with more than ``max_small_files`` small files, applying ``compact_fn`` to their rows."""
        self.recover()
        small_files_df = self._scan("binaryFile", BINARY_FILE_SCHEMA, None).filter(
            F.col("length") < _SMALL_FILE_BYTES
        )
        file_counts_df = small_files_df.groupBy(self._partition_columns).count()
        with staging(self.spark) as stage:
            partitions_df = stage(
                file_counts_df.filter(F.col("count") > max_small_files).drop("count")
            )
            if not partitions_df.isEmpty():
                self._swap(
                    compact_fn(self._read_in(partitions_df)).to(self.schema),
                    partitions_df,
                )

    def recover(self) -> None:
        """Replay the journal if it was fully written but the partition swap has not completed."""
        journal_name, _, state = (
            files.read_text_file(self.spark, self._journal_note) or ""
        ).partition(" ")
        if state == "pending":
            journal_path = f"{self._journals}/{journal_name}"
            df = self.spark.read.schema(self.schema).parquet(f"{journal_path}/rows")
            self._replace_folders(
                df, self.spark.read.parquet(f"{journal_path}/folders")
            )
            files.write_text_file(
                self.spark, self._journal_note, f"{journal_name} applied"
            )

    @property
    def _journals(self) -> str:
        # Readers skip directories whose names start with an underscore.
        return f"{self.path}/_journal"

    @property
    def _journal_note(self) -> str:
        return f"{self._journals}/_STATE"

    @property
    def _partition_columns(self) -> list[str]:
        return ["term", "stretch"] if self.by_stretch else ["term"]

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        return df.withColumn("stretch", sitting_range()) if self.by_stretch else df

    def _laid_out(self, df: DataFrame, clustered: bool) -> DataFrame:
        return self._with_partition_columns(df if clustered else cluster_by_term(df))

    def _folders_of(self, df: DataFrame) -> DataFrame:
        return (
            self._with_partition_columns(df).select(self._partition_columns).distinct()
        )

    def _scan(
        self, file_format: str, schema: StructType, partitions_df: DataFrame | None
    ) -> DataFrame:
        partition_fields = struct_of(
            **{
                name: BIGINT
                for name in self._partition_columns
                if name not in schema.names
            }
        )
        schema = StructType([*schema, *partition_fields])
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        with batched_listing(self.spark):
            df = scan_with_settings(
                self.spark,
                SMALL_SPLIT_SETTINGS,
                lambda session: session.read.load(
                    self.path, file_format, schema, **_VERIFY_CHECKSUM_OPTIONS
                ),
            )
        return df if partitions_df is None else filter_to_partitions(df, partitions_df)

    def _read_in(self, partitions_df: DataFrame | None) -> DataFrame:
        return self._scan("parquet", self.schema, partitions_df).select(
            self.schema.names
        )

    def _lookup_in(self, existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return _filter_by_keys(
            filter_to_partitions(existing_df, self._folders_of(keys_df)).select(
                self.schema.names
            ),
            keys_df,
            "left_semi",
        )

    def _write(
        self, df: DataFrame, mode: str, overwrite_mode: str, clustered: bool = False
    ) -> None:
        df = self._laid_out(df.to(self.schema), clustered)
        options = files.isolated_write_options() | files.no_checksum_write_options(
            self.spark, self.path
        )
        writer = df.write.options(
            partitionOverwriteMode=overwrite_mode,
            **options,
            **_column_statistics_options(self.schema),
        )
        writer.parquet(
            self.path,
            mode=mode,
            partitionBy=self._partition_columns,
            compression="snappy",
        )

    def _swap(self, df: DataFrame, partitions_df: DataFrame) -> None:
        """Replace partitions through a write-ahead journal, because swapping their files is not atomic."""
        with kept_on_error(self.spark, self._journals) as journal_name:
            df.write.parquet(f"{self._journals}/{journal_name}/rows")
            partitions_df.write.parquet(f"{self._journals}/{journal_name}/folders")
            files.write_text_file(
                self.spark, self._journal_note, f"{journal_name} pending"
            )
            self.recover()

    def _folder_name(self) -> Column:
        segments = (f"'{name}=' || string({name})" for name in self._partition_columns)
        return F.expr(" || '/' || ".join(segments)).alias("folder")

    def _clear(self, stale_partitions_df: DataFrame) -> None:
        """Truncate partitions that have no rows left, a rare case that dynamic partition overwrite skips."""
        empty_df = empty_dataframe(self.spark, self.schema).drop(
            *self._partition_columns
        )
        for row in stale_partitions_df.dropna().toLocalIterator():
            empty_df.write.parquet(
                f"{self.path}/{row.folder}", mode="overwrite", compression="snappy"
            )

    def _replace_folders(self, df: DataFrame, partitions_df: DataFrame) -> None:
        """Overwrite partitions from a materialized ``df``, rereading it to find empty ones without a file listing."""
        self._write(df, "overwrite", "dynamic")
        self._clear(
            partitions_df.select(self._folder_name()).subtract(
                self._folders_of(df).select(self._folder_name())
            )
        )

    def _rebuild_folders(
        self, df: DataFrame, partitions_df: DataFrame, clustered: bool
    ) -> None:
        """Overwrite partitions, evaluating ``df`` once. Any that still has an old file got no rows and is truncated."""

        def get_first_file_per_partition() -> DataFrame:
            files_df = self._scan("binaryFile", BINARY_FILE_SCHEMA, partitions_df)
            return files_df.groupBy(self._folder_name()).agg(
                F.min("path").alias("path")
            )

        with staging(self.spark) as stage:
            old_files_df = stage(get_first_file_per_partition())
            self._write(df, "overwrite", "dynamic", clustered)
            self._clear(get_first_file_per_partition().intersect(old_files_df))


class BucketedTable(Table):
    """A hash-partitioned table for data that is too small per term to justify partitioning by term.

    Sitting ranges are hashed into a fixed number of buckets, so updating one sitting touches one partition.
    """

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: StructType) -> Table:
        """Open the table at ``path``, preserving its layout if it is already partitioned by term and sitting range."""
        if files.has_entry(spark, path, "term=*"):
            return Table(spark, path, schema, by_stretch=True)
        return cls(spark, path, schema)

    def overwrite(
        self, df: DataFrame, terms: Terms | None = None, clustered: bool = False
    ) -> None:
        if terms is None:
            super().overwrite(df)
        else:
            terms_df = terms_to_partitions(self.spark, terms)
            df = filter_to_partitions(df, terms_df)
            with staging(self.spark) as stage:
                self.recover()
                self.merge(
                    df,
                    stage(
                        self.read(terms_df)
                        .select(SITTING_KEY)
                        .union(df.select(SITTING_KEY))
                        .distinct()
                    ),
                )

    @property
    def _partition_columns(self) -> list[str]:
        return ["bucket"]

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        bucket_hash = F.xxhash64(
            F.col("term").cast(BIGINT), sitting_range().cast(BIGINT)
        )
        return df.withColumn("bucket", F.pmod(bucket_hash, F.lit(_N_BUCKETS)))

    def _laid_out(self, df: DataFrame, clustered: bool) -> DataFrame:
        return self._with_partition_columns(df).hint("rebalance", "bucket")
