"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. This truncates their lineage, protects against executor
loss, and gives the planner accurate size statistics, so it broadcasts them only when they are small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources import files

Stage = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, use a temporary folder in local mode and raise otherwise."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return spark_context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the Spark application exits."""
    folder = f"{get_checkpoint_folder(spark)}/rollcall-{label}-{uuid.uuid4().hex}"
    file_system, path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def create_result_folder(spark: SparkSession, store_dir: str | None, label: str) -> str:
    """Return the persistent path ``store_dir/label``, which must not exist yet, or a scratch folder if ``store_dir`` is None."""
    if store_dir is None:
        return create_scratch_folder(spark, label)
    if files.exists(spark, f"{store_dir}/{label}"):
        raise FileExistsError(f"{store_dir} already holds {label}")
    return f"{store_dir}/{label}"


def _write_and_read(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, for a result that is reused and must outlive the call."""
    return _write_and_read(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession, "step")
    )


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = files.resolve_hadoop_path(spark, folder)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose files are deleted when the block exits."""
    folder = create_scratch_folder(spark, "staging")
    try:
        yield lambda rows: _write_and_read(spark, rows, folder)
    finally:
        _delete_scratch_folder(spark, folder)


@contextmanager
def kept_on_error(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the name of a new folder in ``parent``, and delete the folder only if the block exits successfully."""
    name = uuid.uuid4().hex
    files.make_folder(spark, f"{parent}/{name}")
    yield name
    _delete_scratch_folder(spark, f"{parent}/{name}")


def make_iteration_materializer(spark: SparkSession) -> Stage:
    """Return a function like :func:`materialize` for iterative algorithms: each call deletes the previous result."""
    folders: list[str] = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        folders.append(create_scratch_folder(spark, "step"))
        materialized_rows = _write_and_read(spark, rows, folders[-1])
        if len(folders) > 1:
            _delete_scratch_folder(spark, folders.pop(0))
        return materialized_rows

    return materialize_iteration
