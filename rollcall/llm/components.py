"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.graphs import connected_components, label_components

# This many edges and their working arrays use about 100 MB.
MAX_EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "a bigint, b bigint"


def _contract_to_stars(links: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite each component as a star, with an edge from every other node to its smallest node."""
    nodes, roots = label_components(np.asarray(links["a"]), np.asarray(links["b"]))
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _contract_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_contract_to_stars, batches)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield _contract_to_stars(pa.Table.from_batches(all_batches))


def assign_component_ids(
    links: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``doc_id`` in the materialized ``links`` to ``component_id``, its component's smallest id.

    Up to ``max_edges_per_task`` edges are processed in one task. Larger graphs are reduced per batch and then
    contracted with joins, so no task has to hold a whole component. Both paths give the same result.
    """
    if links.count() <= max_edges_per_task:
        labels = links.coalesce(1).mapInArrow(_contract_partition, EDGE_SCHEMA)
    else:
        labels = connected_components(
            links.mapInArrow(_contract_each_batch, EDGE_SCHEMA)
        )
        labels = labels.filter(F.col("node") != F.col("component")).select(
            "node", "component"
        )
    return labels.toDF("doc_id", "component_id")
