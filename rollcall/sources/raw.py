"""Raw JSON documents, one row per file: ``file_path``, ``landed_at`` and the full ``json_text``."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.dates import to_utc_ntz
from rollcall.functions.paths import ROSTER, VOTING
from rollcall.schemas import (
    BIGINT,
    BINARY_FILE_SCHEMA,
    RAW_FILE_SCHEMA,
    STRING,
    struct_of,
)
from rollcall.session import batched_listing
from rollcall.sources import files
from rollcall.sources.inputs import UNLIMITED_FILE_AGE_OPTIONS, read_input
from rollcall.sources.layout import (
    Terms,
    terms_to_partitions,
    filter_to_partitions,
    estimate_task_count,
)
from rollcall.sources.tables import empty_dataframe

# For JSON written by this library: fail on malformed records and allow strings of any length.
STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}

_STORED_DOCUMENT_SCHEMA = StructType(
    [*RAW_FILE_SCHEMA, *struct_of(doc_type=STRING, term=BIGINT)]
)


def _decode_binary_files(
    binary_files: DataFrame, raw_dir: str, subfolder: str
) -> DataFrame:
    """Decode the binary files under ``raw_dir/subfolder`` as UTF-8, with paths relative to ``raw_dir``."""
    prefix_length = len(
        files.qualify_path(binary_files.sparkSession, f"{raw_dir}/{subfolder}")
    ) - len(subfolder)
    return binary_files.select(
        F.substr("path", F.lit(prefix_length + 1)).alias("file_path"),
        to_utc_ntz(F.col("modificationTime")).alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("json_text"),
    )


def _list_skipped_files(binary_files: DataFrame, folder: str) -> DataFrame:
    """List the files that the scan skips: empty files (with empty content) and hidden paths (with null content)."""
    spark = binary_files.sparkSession
    # Convert the scan's file listing to a DataFrame without leaving the JVM.
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        binary_files._jdf.inputFiles()
    )
    listing_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    path_col = F.expr(
        "url_decode(replace(replace(value, ':///', ':/'), '+', '%2B')) AS path"
    )
    empty_files = (
        DataFrame(listing_jdf, spark)
        .select(path_col)
        .join(binary_files.select("path"), "path", "left_anti")
    )
    hidden_paths = spark.createDataFrame(
        pa.table(
            {"path": pa.array(files.list_hidden_paths(spark, folder), pa.string())}
        )
    )
    return empty_files.withColumn("content", F.lit(b"")).unionByName(
        hidden_paths, allowMissingColumns=True
    )


def _scan_folder(spark: SparkSession, raw_dir: str, subfolder: str) -> DataFrame:
    """Recursively read all files under ``raw_dir/subfolder``.

    A name starting with ``_`` or ``.`` usually marks a write in progress, so the file is not read and its text is null.
    """
    folder = f"{raw_dir}/{subfolder}"
    if not files.exists(spark, folder):
        return empty_dataframe(spark, RAW_FILE_SCHEMA)
    with batched_listing(spark):
        binary_files = spark.read.load(
            folder, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
    # By default, a task reads at most 32 files, no matter how small they are.
    binary_files = binary_files.coalesce(
        max(estimate_task_count(binary_files), spark.sparkContext.defaultParallelism)
    )
    return _decode_binary_files(
        binary_files.unionByName(
            _list_skipped_files(binary_files, folder), allowMissingColumns=True
        ),
        raw_dir,
        subfolder,
    )


def stream_voting_folder(
    spark: SparkSession, raw_dir: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream files as they arrive under ``raw_dir/votings``. A correction must use a new path to be picked up."""
    binary_files = spark.readStream.load(
        f"{raw_dir}/votings",
        "binaryFile",
        BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        **UNLIMITED_FILE_AGE_OPTIONS,
    )
    return _decode_binary_files(binary_files, raw_dir, "votings")


@dataclass(frozen=True)
class Delivery:
    """A set of roster files and voting files."""

    roster_files: DataFrame
    voting_files: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, raw_dir: str) -> "Delivery":
        """Read one document per file under ``mps/`` and ``votings/``, with the modification time (UTC) as ``landed_at``."""
        if not any(
            files.exists(spark, f"{raw_dir}/{subfolder}")
            for subfolder in ("mps", "votings")
        ):
            raise FileNotFoundError(f"{raw_dir} holds no raw documents")
        return cls(
            _scan_folder(spark, raw_dir, "mps"), _scan_folder(spark, raw_dir, "votings")
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Delivery":
        """Read the ``roster_files`` and ``voting_files`` input tables."""
        return cls(
            read_input(spark, data_dir, "roster_files"),
            read_input(spark, data_dir, "voting_files"),
        )

    @classmethod
    def from_documents(cls, documents: DataFrame) -> "Delivery":
        """Split ``documents`` into roster and voting files by ``doc_type``."""
        return cls(
            *(
                documents.filter(F.col("doc_type") == doc_type).select(
                    RAW_FILE_SCHEMA.names
                )
                for doc_type in (ROSTER, VOTING)
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Delivery":
        """Read the documents in ``folder``, detecting whether it holds input tables, a :class:`RawStore` or plain files."""
        if files.exists(spark, f"{folder}/voting_files.parquet"):
            return cls.from_tables(spark, folder)
        store = RawStore(spark, folder)
        return (
            cls.from_documents(store.read())
            if store.exists()
            else cls.from_folder(spark, folder)
        )

    def documents(self) -> DataFrame:
        """Return the union of roster and voting files, with a ``doc_type`` column."""
        rosters = self.roster_files.withColumn("doc_type", F.lit(ROSTER))
        return rosters.unionByName(
            self.voting_files.withColumn("doc_type", F.lit(VOTING))
        )

    def fingerprint(self) -> str:
        """Compute a short fingerprint that changes when a file is added, removed, modified or redelivered."""
        row_hash = F.xxhash64("doc_type", "file_path", "landed_at", "json_text")
        n_files, digest = (
            self.documents().agg(F.count("*"), F.hex(F.bit_xor(row_hash))).first()
        )
        return f"{n_files}-{digest}"


@dataclass(frozen=True)
class RawStore:
    """Documents stored as UTF-8 JSON Lines, partitioned by document type and term.

    Each file holds many documents, so downstream jobs avoid listing and opening one file per voting.
    """

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether the store has been written to."""
        return files.exists(self.spark, self._path)

    def read(self, terms: Terms | None = None) -> DataFrame:
        """Read documents with their ``doc_type`` and ``term``, optionally filtered to ``terms``. Null terms are always included."""
        if not self.exists():
            return empty_dataframe(self.spark, _STORED_DOCUMENT_SCHEMA)
        documents = (
            self.spark.read.schema(_STORED_DOCUMENT_SCHEMA)
            .options(**STRICT_JSON_OPTIONS)
            .json(self._path)
        )
        if terms is None:
            return documents
        return filter_to_partitions(
            documents, terms_to_partitions(self.spark, terms)
        ).union(documents.filter(F.isnull("term")))

    def append(self, documents: DataFrame) -> None:
        """Append documents without modifying existing files."""
        rebalanced_documents = documents.to(_STORED_DOCUMENT_SCHEMA).hint(
            "rebalance", "doc_type", "term"
        )
        writer = rebalanced_documents.write.options(
            **files.isolated_write_options()
        ).partitionBy("doc_type", "term")
        writer.json(self._path, mode="append", encoding="UTF-8")

    @property
    def _path(self) -> str:
        return f"{self.folder}/documents"
