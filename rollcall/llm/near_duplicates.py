"""Near-duplicate detection with b-bit MinHash.

Documents with identical shingle sets are deduplicated first. Those sharing an LSH bucket become candidates,
which are filtered by signature-estimated similarity and then verified against the full shingle sets.

Only connected components are needed, so a bucket's pairs are never materialized. The first pass compares each
member with the bucket's leader (its minimum id), connecting a near-duplicate group of any size in linear time.
In buckets that still span multiple components, a second pass compares members outside the largest with all others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.chunks import with_computed_columns
from rollcall.llm.columns import quoted_col, text_or_empty
from rollcall.llm.components import MAX_EDGES_PER_TASK, assign_component_ids
from rollcall.llm.key_sets import KeySet
from rollcall.llm.minhash import BAND_MASK, SKETCH_SCHEMA, MinHash
from rollcall.llm.pools import BLOCK_WEIGHT, link_pools
from rollcall.operators.skew import join_aggregate
from rollcall.sources.scratch import materialize, staging


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct shingle set, keyed by its minimum document id."""
    sketch_aggs = [
        F.any_value(name).alias(name) for name in ("n_shingles", "buckets", "signature")
    ]
    has_duplicates = (F.min("doc_id") < F.max("doc_id")).alias("has_copies")
    return sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id"), has_duplicates, *sketch_aggs
    )


def _identical_set_edges(sketches: DataFrame, unique_sketches: DataFrame) -> DataFrame:
    canonical_ids = unique_sketches.filter("has_copies").select(
        "set_digest", F.col("doc_id").alias("b")
    )
    edges = sketches.select("set_digest", F.col("doc_id").alias("a")).join(
        canonical_ids, "set_digest"
    )
    return edges.filter(F.col("a") != F.col("b")).select("a", "b")


def _shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its ``size`` and minimum id as ``leader``."""
    members = unique_sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return join_aggregate(members, buckets.filter(F.col("size") > 1), ["bucket"])


def _build_leader_pools(members: DataFrame) -> DataFrame:
    """Build one pool per leader, so it is compared once with each distinct member of its buckets."""
    return members.select(
        F.col("leader").alias("pool"),
        F.lit(0).alias("band"),
        "doc_id",
        "n_shingles",
        F.col("doc_id").alias("label"),
        (F.col("doc_id") != F.col("leader")).alias("settled"),
    ).distinct()


def _build_unresolved_pools(labelled: DataFrame) -> DataFrame:
    """Build one pool per bucket with multiple labels, marking members with the most frequent label ``settled``."""
    label_counts = labelled.groupBy("bucket", "label").count()
    top_label = F.max(F.struct("count", "label"))["label"].alias("largest")
    unresolved = (
        label_counts.groupBy("bucket")
        .agg(top_label, F.count("*").alias("n_parts"))
        .filter(F.col("n_parts") > 1)
    )
    return join_aggregate(labelled, unresolved, ["bucket"]).select(
        F.col("bucket").alias("pool"),
        F.col("bucket").bitwiseAND(BAND_MASK).cast("int").alias("band"),
        "doc_id",
        "n_shingles",
        "label",
        (F.col("label") == F.col("largest")).alias("settled"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = BLOCK_WEIGHT,
    max_links_in_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and that document is kept.
    Null texts and texts with no words have empty shingle sets and match nothing. Rows with a null id
    also match nothing; they are kept with a null component. Rows sharing an id are treated as one
    document with the edges of all its texts, but each still yields an output row. Other columns are
    ignored. Empty input yields no rows. ``block_weight`` and ``max_links_in_task`` only affect task size.
    """
    doc_id = quoted_col(docs, id_column).cast("bigint")
    text = text_or_empty(quoted_col(docs, text_column))
    texts = docs.select(doc_id.alias("doc_id"), text.alias("text"))
    component = F.coalesce("component_id", "doc_id")
    with staging(docs.sparkSession) as stage:
        sketched = with_computed_columns(
            texts,
            {"text": texts["text"]},
            lambda chunk: minhash.sketch(chunk["text"]),
            SKETCH_SCHEMA,
        )
        sketches = stage(sketched.drop("text"))
        valid_sketches = sketches.filter(
            F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        )
        unique_sketches = stage(_deduplicate_sketches(valid_sketches))
        members = stage(_shared_buckets(unique_sketches))
        edges = link_pools(
            _build_leader_pools(members),
            unique_sketches,
            texts,
            minhash,
            block_weight,
            stage,
        )

        # Skip buckets of size two: the leader pass already compared their only pair.
        large_buckets = members.filter(F.col("size") > 2).join(
            assign_component_ids(edges, max_links_in_task), "doc_id", "left"
        )
        labelled = stage(
            large_buckets.select(
                "bucket", "doc_id", "n_shingles", component.alias("label")
            )
        )
        pools = stage(_build_unresolved_pools(labelled))
        if not pools.isEmpty():
            edges = edges.union(
                link_pools(pools, unique_sketches, texts, minhash, block_weight, stage)
            )

        components = assign_component_ids(
            edges.union(stage(_identical_set_edges(valid_sketches, unique_sketches))),
            max_links_in_task,
        )
        groups = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(groups)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`near_duplicate_groups`, with their columns unchanged."""
    groups = near_duplicate_groups(docs, minhash, id_column, text_column)
    return KeySet(groups.filter(~F.col("kept")).select("doc_id")).reject(
        docs, quoted_col(docs, id_column)
    )
