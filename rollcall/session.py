"""Spark configuration. The caller's settings always take precedence, and only :func:`local_session` tunes a session."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# For streams that never expire keys: keep state on disk, with a fixed-size memory cache.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    # Otherwise every state partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Each Arrow batch sent to Python has several off-heap copies and can reach 64 MB by default.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}

# Spark's default 128 MB split holds about 70 million ballots, which a single task would have to pack in memory.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "32k",
}

_SINGLE_MACHINE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A ballot takes about two bytes on disk, so even small files need small splits to keep all cores busy.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Favor throughput over short GC pauses, and cache the many generated classes that the jobs reuse.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a local table's partitions on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}

_SETTINGS_LOCK = threading.RLock()


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set in the session, and return their keys."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        return unset_keys


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value, unless the session is configured otherwise.

    This is the only setting the library leaves in a session, because lazy DataFrames need it at execution time.
    """
    apply_default_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset settings until the block exits. A stream keeps the settings it started with."""
    with _SETTINGS_LOCK:
        applied_keys = apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Use one listing task per core for readers opened in the block, instead of the default of one per folder."""
    n_tasks = max(spark.sparkContext.defaultParallelism, 1)
    return temporary_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)},
    )


def scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    load: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the file scan created by ``load``, using ``settings`` as defaults for keys unset in the session.

    Splits are planned at execution time from the settings of the session that created the scan. The scan
    is therefore created in a cloned session, which leaves the caller's other scans unaffected.
    """
    if all(spark.conf.get(key, None) is not None for key in settings):
        return load(spark)
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    apply_default_settings(cloned_session, settings)
    # Only Spark's default V1 data sources produce a relation that another session can reuse.
    cloned_session.conf.unset("spark.sql.sources.useV1SourceList")
    relation = load(cloned_session)._jdf.queryExecution().analyzed().relation()
    return DataFrame(spark._jsparkSession.baseRelationToDataFrame(relation), spark)


def local_session(
    cores: int | str = "*", memory: str = "8g", shuffle_partitions: int = 8
) -> SparkSession:
    """Get or create a session tuned for a single machine, for experimentation and tests."""
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": shuffle_partitions,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("rollcall")
    return builder.config(
        map=_SINGLE_MACHINE_SETTINGS | resource_settings
    ).getOrCreate()
