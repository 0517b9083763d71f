"""Skew-resistant operators that stay parallel when one term holds much of the data."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.sources.scratch import Stage, materialize

# A broadcast hash table with this many narrow rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small; otherwise joins shuffle it."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that was grouped by the join key.

    By default, Spark reuses the aggregate's partitioning for the join, but adaptive query execution
    splits a skewed partition only when both sides come directly from a shuffle. Rebalancing ``agg_df``
    first keeps skew join optimization available when it is too large to broadcast.
    """
    return df.join(agg_df.hint("rebalance"), list(on), how)


def with_ranks(
    df: DataFrame, group: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add rank columns: 1 plus the number of rows in the group with a higher value, or null for a null value.

    Only the distinct values of a group are sorted, not its rows.

    :param rank_cols: maps each new column name to the column that it ranks.
    """
    ranked = df
    for rank_col, value_col in rank_cols.items():
        counts = (
            df.filter(F.col(value_col).isNotNull()).groupBy(*group, value_col).count()
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy(*group).orderBy(F.desc(value_col))
        )
        value_ranks = counts.select(
            *group,
            value_col,
            (cumulative_count - F.col("count") + 1).cast("int").alias(rank_col),
        )
        ranked = ranked.join(value_ranks, [*group, value_col], "left")
    return ranked


def with_running_total(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    stage: Stage = materialize,
) -> DataFrame:
    """Add ``running_total``: the cumulative sum of ``value_col`` per group, ordered by ``order_by``, ties included.

    Rows are range-partitioned, so a large group spans many tasks. Each task sums its own partition and
    adds the group's totals from earlier partitions, of which there is at most one per task.
    """
    partition_key = [*group, "sort_range"]
    partitioned = stage(
        df.repartitionByRange(*group, *order_by).withColumn(
            "sort_range", F.spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy(partition_key).agg(
        F.sum(value_col).alias("range_total")
    )
    cumulative_total = F.sum("range_total").over(
        Window.partitionBy(*group).orderBy("sort_range")
    )
    offsets = partition_totals.select(
        *partition_key, (cumulative_total - F.col("range_total")).alias("running_total")
    )
    local_total = F.sum(value_col).over(
        Window.partitionBy(partition_key).orderBy(*order_by)
    )
    return (
        partitioned.join(offsets, partition_key)
        .withColumn("running_total", F.col("running_total") + local_total)
        .drop("sort_range")
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], k: int = 1
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``position``. Spark applies the group limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def top_k_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Only those rows are moved to a single partition."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(k).select(position.alias("position"), *df.columns)
    )


def dispatch_by_group_size(
    df: DataFrame,
    group: Sequence[str],
    fits_in_task: Column,
    in_memory_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an iterative algorithm to every group, choosing the implementation by the group's measured size.

    Groups for which the aggregate ``fits_in_task`` is true use ``in_memory_fn``, which may hold a whole group
    in memory and needs a single shuffle. The others use ``distributed_fn``, which shuffles in every iteration.
    """
    group = list(group)
    df = materialize(df)
    large_groups = (
        df.groupBy(group)
        .agg(fits_in_task.alias("fits"))
        .filter(~F.col("fits"))
        .select(group)
    )
    if large_groups.isEmpty():
        return in_memory_fn(df)
    large_groups = materialize(large_groups)
    small_group_results = in_memory_fn(df.join(large_groups, group, "left_anti"))
    return small_group_results.unionByName(
        distributed_fn(materialize(df.join(large_groups, group, "left_semi")))
    )
