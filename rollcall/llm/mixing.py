"""Mix sources according to target weights, with exact word budgets.

Each document is hashed to a sampling key. Within each source, keys are range-sorted and a running total of
document sizes locates the cutoff where the budget is exhausted. Budgets larger than the source are filled
with full epochs first. Only keys and sizes are shuffled: the result is one cutoff per source, which can
be applied to each document within its existing partition.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.columns import (
    WORD_PATTERN,
    quoted_col,
    columns_except,
    text_or_empty,
    word_count,
)
from rollcall.operators.skew import broadcast_if_small, with_running_total
from rollcall.sources.scratch import materialize, staging

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFn = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFn:
    """Assign weights by source name. The key None matches the null source; unlisted sources get weight 0."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return assign_weights


def cycled_weights(weights: Sequence[float]) -> WeightFn:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        unit_weighted = sources.withColumn("weight", F.lit(1))
        numbered = with_running_total(
            unit_weighted, [], [F.asc_nulls_last("source")], "weight"
        )
        weight_idx = ((F.col("running_total") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit(list(map(float, weights))), weight_idx)
        ).drop("running_total")

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Sizes are measured in words delimited by ASCII whitespace.

    A total budget of ``share`` times the corpus size is allocated to sources by weight. Each source is
    capped at ``max_epochs`` times its own size, and any excess is redistributed to the others by weight.
    """

    weigh: WeightFn
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"


def _source_join_key(docs: DataFrame, config: MixConfig) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(
        quoted_col(docs, config.source_column).cast("string").alias("source")
    )


def _sampling_key(docs: DataFrame, config: MixConfig) -> Column:
    return F.xxhash64(
        F.lit(config.seed),
        quoted_col(docs, config.id_column),
        quoted_col(docs, config.text_column),
    )


def _document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    return docs.select(
        quoted_col(docs, config.id_column).alias("doc_id"),
        _source_join_key(docs, config).alias("origin"),
        _sampling_key(docs, config).alias("key"),
        word_count(quoted_col(docs, config.text_column)).alias("size"),
    )


def _with_target_sizes(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = F.col("weight")
    max_size = F.col("source_size") * config.max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_size
        remaining = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, max_size).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, max_size.cast("double"))
            )
        scale = next_scale


def _compute_cutoffs(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs``, the ``cut_key`` ending its partial epoch, and ``cut_size`` at that key."""
    with staging(sizes.sparkSession) as stage:
        sources = stage(
            sizes.groupBy("origin", "origin.source").agg(
                F.sum("size").alias("source_size")
            )
        )
        targets = _with_target_sizes(stage(config.weigh(sources)), config)
        budget = F.round("target").cast("bigint")
        epoch_size = F.greatest("source_size", F.lit(1))
        budgets = targets.withColumns(
            {
                "epochs": F.call_function("div", budget, epoch_size),
                "rest": budget % epoch_size,
            }
        )

        key_sizes = sizes.groupBy("origin", "key").agg(
            F.sum("size").alias("size"), F.count("*").alias("repeats")
        )
        running_totals = with_running_total(
            key_sizes, ["origin"], ["key"], "size", stage
        )
        remaining = F.col("rest") - (F.col("running_total") - F.col("size"))
        cutoff_keys = (
            running_totals.join(
                broadcast_if_small(budgets.select("origin", "rest")), "origin"
            )
            .filter((remaining >= 0) & (remaining < F.col("size")))
            .select(
                "origin",
                F.col("key").alias("cut_key"),
                F.round(remaining / F.col("repeats")).alias("cut_size"),
            )
        )
        cutoffs = budgets.join(cutoff_keys, "origin", "left").withColumn(
            "cut_size", F.col("cut_size").cast("int")
        )
        return broadcast_if_small(materialize(cutoffs))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` and ``source`` for each row.

    ``taken`` is the number of words sampled across all epochs. It sums to each source's rounded target,
    and only the document at the cutoff is truncated. The plan depends on the seed and the data, not on
    row order or partitioning. A null text has size 0, and null is treated as a regular source.
    Rows with the same id, text and source are sampled identically, so a cutoff on n such duplicates
    can miss the target by up to n / 2 words. Other columns are ignored. Empty input yields no rows.
    """
    sizes = materialize(_document_sizes(docs, config))
    key, size = F.col("key"), F.col("size")
    last_epoch_size = F.when(key < F.col("cut_key"), size).when(
        key == F.col("cut_key"), F.least("cut_size", size)
    )
    sampled_size = F.col("epochs") * size + last_epoch_size.otherwise(0)
    plan = sizes.join(_compute_cutoffs(sizes, config), "origin")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size.alias("taken"), "source"
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    suffix = F.element_at(F.split(text, F.lit(WORD_PATTERN), n_words + 1), -1)
    return F.left(text, F.length(text) - F.length(suffix))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting each row once per zero-based ``epoch`` that samples it.

    The text at a source's cutoff is truncated after its last sampled word. Rows with no words are
    dropped. All other columns are preserved, except that an existing ``epoch`` column is replaced.
    """
    with staging(docs.sparkSession) as stage:
        cutoffs = _compute_cutoffs(stage(_document_sizes(docs, config)), config)
    keyed_docs = docs.filter(
        text_or_empty(quoted_col(docs, config.text_column)).rlike(WORD_PATTERN)
    ).select(
        F.struct(*columns_except(docs, ["epoch"])).alias("document"),
        _source_join_key(docs, config).alias("origin"),
        _sampling_key(docs, config).alias("key"),
    )
    at_cutoff = F.col("key") == F.col("cut_key")
    n_copies = F.col("epochs") + (
        (F.col("key") < F.col("cut_key")) | (at_cutoff & (F.col("cut_size") > 0))
    ).cast("int")
    sampled = keyed_docs.join(cutoffs, "origin").filter(n_copies > 0)
    sampled = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_copies.cast("int") - 1))
    )
    fields = {
        name: F.col("document")[name]
        for name in keyed_docs.schema["document"].dataType.names
    }
    text = fields[config.text_column]
    should_truncate = at_cutoff & (F.col("epoch") == F.col("epochs"))
    fields[config.text_column] = F.when(
        should_truncate, _truncate_to_words(text, F.col("cut_size"))
    ).otherwise(text)
    return sampled.select(
        *(value.alias(name) for name, value in fields.items()), "epoch"
    )
