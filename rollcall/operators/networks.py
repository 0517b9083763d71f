"""Analyse each term's voting similarity graph. ``pairs`` is the result of ``similarity.compute_pair_counts``."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.graphs import components_by_group, pagerank
from rollcall.operators.packing import merge_bitmaps, unpack_bitmaps
from rollcall.operators.similarity import (
    MIN_SHARED_VOTINGS,
    drop_self_pairs,
    find_nearest_neighbours,
    compute_pair_counts,
)
from rollcall.operators.skew import join_aggregate
from rollcall.schemas import MEMBER_KEY
from rollcall.sources.scratch import materialize


def _extract_members(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("mp_a") == F.col("mp_b")).select(
        "term", F.col("mp_a").alias("mp_id")
    )


def detect_voting_blocs(
    pairs: DataFrame,
    min_similarity: Fraction = Fraction(9, 10),
    min_shared: int = MIN_SHARED_VOTINGS,
) -> DataFrame:
    """Group members into blocs, the connected components of the thresholded voting similarity graph."""
    is_similar = (
        F.col("n_same") * min_similarity.denominator
        >= F.col("n_shared") * min_similarity.numerator
    )
    is_edge = is_similar & (F.col("n_shared") >= min_shared)
    filtered_pairs = materialize(
        pairs.filter(is_edge | (F.col("mp_a") == F.col("mp_b"))).select(
            "term", "mp_a", "mp_b"
        )
    )
    edges = drop_self_pairs(filtered_pairs)
    components = components_by_group(
        edges.toDF("term", "a", "b"), ["term"]
    ).withColumnRenamed("node", "mp_id")
    endpoints = edges.select("term", F.explode(F.array("mp_a", "mp_b")).alias("mp_id"))
    members = (
        _extract_members(filtered_pairs)
        .join(components, MEMBER_KEY, "left")
        .select(*MEMBER_KEY, F.coalesce("component", "mp_id").alias("bloc_id"))
    )
    bloc_sizes = members.groupBy("term", "bloc_id").agg(F.count("*").alias("bloc_size"))
    return (
        join_aggregate(members, bloc_sizes, ["term", "bloc_id"])
        .join(endpoints.groupBy(MEMBER_KEY).count(), MEMBER_KEY, "left")
        .select(
            *MEMBER_KEY, "bloc_id", "bloc_size", F.zeroifnull("count").alias("n_links")
        )
    )


def compute_member_centrality(
    choices: DataFrame, k: int = 5, min_shared: int = MIN_SHARED_VOTINGS
) -> DataFrame:
    """Compute PageRank on the directed ``k``-nearest-neighbour graph of all members who cast a vote."""
    knn_edges = find_nearest_neighbours(
        compute_pair_counts(choices), k, min_shared
    ).select(*MEMBER_KEY, "neighbour_id")
    members = unpack_bitmaps(merge_bitmaps(choices, "term"))
    graph = materialize(
        knn_edges.unionByName(members, allowMissingColumns=True).toDF(
            "term", "node", "target"
        )
    )
    in_degrees = graph.groupBy("term", F.col("target").alias("node")).count()
    ranked = pagerank(graph, ["term"]).join(in_degrees, ["term", "node"], "left")
    return ranked.select(
        "term",
        F.col("node").alias("mp_id"),
        F.zeroifnull("count").alias("in_degree"),
        F.col("rank").alias("centrality"),
    )
