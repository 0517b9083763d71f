"""Partitioning helpers that control how rows are distributed across tasks and files."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.skew import broadcast_if_small

# A collection of term numbers, or a DataFrame with a ``term`` column.
Terms = Collection[int] | DataFrame

_SITTING_RANGE_BITS = 7
_VOTE_RANGE_BITS = 8

# About two million ballots on disk, which need a few hundred megabytes of memory to sort or aggregate.
INPUT_BYTES_PER_TASK = 4 * 2**20
_MAX_TASKS = 100_000
# Spark reports Long.MaxValue for a source of unknown size.
_UNKNOWN_SIZE = 2**63 - 1


def sitting_range() -> Column:
    """Bucket sitting numbers into ranges of 128. Most terms fit in one bucket; a long term spans many."""
    return F.shiftright("sitting", _SITTING_RANGE_BITS)


def vote_range() -> Column:
    """Bucket voting numbers into ranges of 256. Only a very long sitting spans more than one bucket."""
    return F.shiftright("vote_id", _VOTE_RANGE_BITS)


def _estimate_source_bytes(rows: DataFrame) -> int:
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )


def estimate_task_count(rows: DataFrame, *other_dfs: DataFrame) -> int:
    """Estimate the task count for a fixed input size per task. Uses plan statistics, so no data is read."""
    n_bytes = sum(map(_estimate_source_bytes, (rows, *other_dfs)))
    if n_bytes >= _UNKNOWN_SIZE:
        return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(n_bytes // INPUT_BYTES_PER_TASK + 1, _MAX_TASKS)


def spread(
    rows: DataFrame, *partition_cols: Column | str, n_tasks: int | None = None
) -> DataFrame:
    """Repartition by ``partition_cols``. By default, ``n_tasks`` scales with the input via :func:`estimate_task_count`.

    Adaptive query execution (AQE) sizes partitions by shuffle bytes. Ballots compress so well that it would assign
    tens of millions to one task, so AQE picks the count only when the input is too small to use all cores.
    """
    n_tasks = n_tasks or estimate_task_count(rows)
    if n_tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*partition_cols)
    return rows.repartition(n_tasks, *partition_cols)


def terms_to_partitions(spark: SparkSession, terms: Terms) -> DataFrame:
    """Convert ``terms`` to a DataFrame with a single ``term`` column."""
    if isinstance(terms, DataFrame):
        return terms.select("term")
    return spark.range(1).select(
        F.explode(F.lit(list(terms)).cast("array<bigint>")).alias("term")
    )


def filter_to_partitions(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``partitions``, enabling pruning if the table is partitioned by the join keys.

    Dynamic partition pruning requires a selective predicate on the broadcast side, hence the always-true count filter.
    """
    distinct_partitions = (
        partitions.groupBy(partitions.columns)
        .count()
        .filter(F.col("count") > 0)
        .drop("count")
    )
    return rows.join(
        broadcast_if_small(distinct_partitions), partitions.columns, "left_semi"
    ).select(rows.columns)


def cluster_by_term(rows: DataFrame) -> DataFrame:
    """Rebalance before a write so that each small term goes to one task and a large term is split across many."""
    if "sitting" not in rows.columns:
        return rows.hint("rebalance", "term")
    return (
        rows.withColumn("stretch", sitting_range())
        .hint("rebalance", "term", "stretch")
        .drop("stretch")
    )
