"""Iterative graph algorithms on DataFrames. Each state is materialized, replacing the previous one, to truncate lineage."""

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.skew import join_aggregate, dispatch_by_group_size
from rollcall.operators.tiles import build_group_result
from rollcall.schemas import BIGINT, DOUBLE, struct_of
from rollcall.sources.scratch import make_iteration_materializer

MAX_EDGES_PER_TASK = 2_000_000


def _relabel(
    df: DataFrame, column: str, leaders: DataFrame, group: list[str]
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = df.join(
        leaders.withColumnRenamed("node", column), [*group, column], "left"
    )
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


def connected_components(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with the smallest node in its ``component``.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours
    (randomised contraction; Bögeholz, Brand and Todor, 2020). A clique contracts in one iteration and
    a path in O(log n) iterations, and no task holds an entire component.

    :param group: columns that identify a graph; node ids are scoped to their group.
    """
    group = list(group)
    a, b = F.col("a"), F.col("b")
    materialize_edges, materialize_leaders, materialize_labels = (
        make_iteration_materializer(edges.sparkSession) for _ in range(3)
    )
    edges = materialize_edges(edges.select(*group, a, b))
    labels = None
    for iteration in count():
        endpoints = [
            F.struct(
                F.xxhash64(node, F.lit(iteration)).alias("priority"),
                node.alias("leader"),
            )
            for node in (a, b)
        ]
        candidates = edges.select(
            *group,
            F.explode(F.array(a, b)).alias("node"),
            F.least(*endpoints).alias("offer"),
        )
        leader = F.min_by("offer.leader", "offer.priority").alias("leader")
        leaders = materialize_leaders(candidates.groupBy(*group, "node").agg(leader))
        if labels is None:
            labels = materialize_labels(leaders.withColumnRenamed("leader", "label"))
        else:
            labels = materialize_labels(_relabel(labels, "label", leaders, group))
        contracted = _relabel(
            _relabel(edges, "a", leaders, group), "b", leaders, group
        ).filter(a != b)
        edges = materialize_edges(
            contracted.select(
                *group, F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
    component_ids = labels.groupBy(*group, "label").agg(
        F.min("node").alias("component")
    )
    return join_aggregate(labels, component_ids, [*group, "label"]).drop("label")


def label_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique([a, b], return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _components_in_task(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    def compute_components(table: pa.Table) -> pa.Table:
        nodes, components = label_components(
            table["a"].to_numpy(), table["b"].to_numpy()
        )
        return build_group_result(table, group, node=nodes, component=components)

    schema = StructType(
        [*edges.select(*group).schema, *struct_of(node=BIGINT, component=BIGINT)]
    )
    return edges.groupBy(*group).applyInArrow(compute_components, schema)


def components_by_group(
    edges: DataFrame, group: Sequence[str], max_links_in_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute :func:`connected_components` for many independent, mostly small graphs with integer node ids."""
    in_memory_fn = partial(_components_in_task, group=group)
    distributed_fn = partial(connected_components, group=group)
    return dispatch_by_group_size(
        edges, group, F.count("*") <= max_links_in_task, in_memory_fn, distributed_fn
    )


def find_roots(forest: DataFrame) -> DataFrame:
    """Add each node's ``root`` to a table of ``node`` and ``parent``, where root nodes have a null parent.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own, doubling the distance covered.
    """
    materialize_state = make_iteration_materializer(forest.sparkSession)
    state = materialize_state(
        forest.withColumns(
            {"root": F.coalesce("parent", "node"), "done": F.isnull("parent")}
        )
    )
    while not state.filter(~F.col("done")).isEmpty():
        ancestors = state.select("node", "root", "done").toDF(
            "root", "next_root", "done"
        )
        updated = state.filter(~F.col("done")).drop("done").join(ancestors, "root")
        updated = updated.drop("root").withColumnRenamed("next_root", "root")
        state = materialize_state(state.filter("done").unionByName(updated))
    return state.drop("done")


def _pagerank_in_task(
    links: DataFrame, group: list[str], iterations: int, damping: float
) -> DataFrame:
    def compute_ranks(table: pa.Table) -> pa.Table:
        nodes = np.unique(table["node"].to_numpy())
        edges = table.drop_null()
        source, target = (
            np.searchsorted(nodes, edges[name].to_numpy())
            for name in ("node", "target")
        )
        out_degree = np.bincount(source, minlength=len(nodes))
        rank = np.full(len(nodes), 1 / len(nodes))
        for _ in range(iterations):
            incoming_rank = np.bincount(
                target, rank[source] / out_degree[source], len(nodes)
            )
            rank = (1 - damping + damping * rank[out_degree == 0].sum()) / len(
                nodes
            ) + damping * incoming_rank
        return build_group_result(table, group, node=nodes, rank=rank)

    schema = StructType(
        [*links.select(group).schema, *struct_of(node=BIGINT, rank=DOUBLE)]
    )
    return links.groupBy(group).applyInArrow(compute_ranks, schema)


def _pagerank_by_joins(
    links: DataFrame, group: list[str], iterations: int, damping: float
) -> DataFrame:
    node_key = [*group, "node"]
    nodes = links.groupBy(node_key).agg(F.count("target").alias("out_degree"))
    node_counts = nodes.groupBy(group).agg(F.count("*").alias("n_nodes"))
    materialize_state = make_iteration_materializer(links.sparkSession)
    state = materialize_state(
        join_aggregate(nodes, node_counts, group).withColumn(
            "rank", 1 / F.col("n_nodes")
        )
    )
    for _ in range(iterations):
        edges_with_rank = links.dropna(subset="target").join(state, node_key)
        incoming_rank = edges_with_rank.groupBy(
            *group, F.col("target").alias("node")
        ).agg(F.sum(F.col("rank") / F.col("out_degree")).alias("received"))
        dangling_rank = (
            state.filter(F.col("out_degree") == 0)
            .groupBy(group)
            .agg(F.sum("rank").alias("stranded"))
        )
        base_rank = (1 - damping + damping * F.zeroifnull("stranded")) / F.col(
            "n_nodes"
        )
        joined = join_aggregate(
            state.join(incoming_rank, node_key, "left"), dangling_rank, group, "left"
        )
        updated = joined.withColumn(
            "rank", base_rank + damping * F.zeroifnull("received")
        )
        state = materialize_state(updated.drop("received", "stranded"))
    return state.select(*node_key, "rank")


def pagerank(
    links: DataFrame,
    group: Sequence[str],
    iterations: int = 20,
    damping: float = 0.85,
    max_links_in_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Compute the PageRank of each ``node`` within its group. Ranks sum to 1 per group.

    ``links`` has one row per ``node`` and ``target``. Every node must appear in the ``node`` column, with a
    null target if it has no outgoing edges. The rank of these dangling nodes is distributed evenly across the group.
    """
    params = {"group": list(group), "iterations": iterations, "damping": damping}
    in_memory_fn = partial(_pagerank_in_task, **params)
    distributed_fn = partial(_pagerank_by_joins, **params)
    return dispatch_by_group_size(
        links, group, F.count("*") <= max_links_in_task, in_memory_fn, distributed_fn
    )
