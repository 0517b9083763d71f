"""Readers for the input tables, each stored in the data folder as a file or subfolder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.session import SMALL_SPLIT_SETTINGS, scan_with_settings
from rollcall.sources import files

# By default, a file stream ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, using small splits regardless of table size."""
    path = f"{data_dir}/{name}.parquet"
    return scan_with_settings(
        spark,
        SMALL_SPLIT_SETTINGS,
        lambda session: session.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(path),
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema).options(**UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # A file stream requires a folder or a glob, so express the single file as a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, picking up new files as they arrive."""
    return stream_parquet(
        spark,
        f"{data_dir}/{name}.parquet",
        schemas.INPUT_SCHEMAS[name],
        files_per_batch,
    )
