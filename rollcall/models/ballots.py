"""Impute members' votes with collaborative filtering, weighting colleagues by their agreement rate."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall.functions.labels import ABSENT, CHOICES, YES, is_cast
from rollcall.models.evaluation import Evaluation, accuracy, is_held_out
from rollcall.operators import tiles
from rollcall.operators.lines import semi_join_electronic_votings
from rollcall.operators.packing import block_index, count_set_bits, pack_bitmaps
from rollcall.operators.similarity import compute_pair_counts
from rollcall.operators.tiles import CHOICE_CODES, DEFAULT_TILE_SIZE, TileSize
from rollcall.schemas import BALLOT_KEY, BIGINT, STRING, VOTING_KEY, voting_keyed_struct
from rollcall.sources.scratch import Stage, materialize, staging

# A colleague's weight is their agreement rate raised to this power: 90% weighs about six times as much as 80%.
_WEIGHT_EXPONENT = 16
# Weights are scaled by this factor and rounded to integers, so sums are exact regardless of summation order.
_MAX_WEIGHT = 2**36
_NO_OVERLAP_WEIGHT = _MAX_WEIGHT * 0.5**_WEIGHT_EXPONENT

_TILE_KEY = ["term", "slice", "asking_panel", "voting_panel"]
_SUPPORT_SCHEMA = voting_keyed_struct(
    actual=STRING, mp_id=BIGINT, **dict.fromkeys(CHOICES, BIGINT)
)


def _argmax_choice(scores: dict[str, Column]) -> Column:
    """Return the highest-scoring choice, breaking ties by lowest choice code."""
    ranked = (
        F.struct(scores[label], F.lit(-code), F.lit(label))
        for label, code in CHOICE_CODES.items()
    )
    return F.greatest(*ranked)["col3"]


def _learn_colleague_weights(
    training: DataFrame, grids: DataFrame, tile_size: TileSize
) -> DataFrame:
    """Compute weights over the whole term and collect them as ``colleagues`` per member and ``voting_panel``."""
    pairs = compute_pair_counts(training, size=tile_size).where(
        F.col("mp_a") < F.col("mp_b")
    )
    weight = F.rint(
        ((F.col("n_same") + 1) / (F.col("n_shared") + 2)) ** _WEIGHT_EXPONENT
        * _MAX_WEIGHT
    ).alias("weight")
    endpoints = F.explode(F.create_map("mp_a", "mp_b", "mp_b", "mp_a")).alias(
        "mp_id", "colleague"
    )
    panels = {
        "asking_panel": tiles.panel_index(block_index("mp_id")),
        "voting_panel": tiles.panel_index(block_index("colleague")),
    }
    directed_pairs = tiles.with_grid(
        pairs.select("term", endpoints, weight), grids, ["term"]
    ).withColumns(panels)
    by_member = directed_pairs.groupBy("term", "mp_id", "n_slices", *panels)
    return by_member.agg(
        F.collect_list(F.struct("colleague", "weight")).alias("colleagues")
    )


def _compute_support(tile: pa.Table, weights: pa.Table) -> pa.Table:
    """For each target ballot in a tile, sum the weights of the tile's colleagues by choice."""
    if not len(tile):
        return to_arrow_schema(_SUPPORT_SCHEMA).empty_table()
    ballots = tiles.unpack_tile(tile)
    members = ballots.member_ids
    choices = ballots.matrix()
    is_target = ballots.code == 0
    colleague_lists = weights["colleagues"].combine_chunks()
    member = weights["mp_id"].to_numpy()[
        colleague_lists.value_parent_indices().to_numpy()
    ]
    colleague, weight = (
        field.to_numpy() for field in colleague_lists.flatten().flatten()
    )
    in_tile = np.isin(member, members) & np.isin(colleague, members)
    weight_matrix = np.full((len(members), len(members)), _NO_OVERLAP_WEIGHT)
    weight_matrix[
        np.searchsorted(members, colleague[in_tile]),
        np.searchsorted(members, member[in_tile]),
    ] = weight[in_tile]

    result = tile.select([*VOTING_KEY, "actual"]).take(ballots.row[is_target])
    result = result.append_column("mp_id", pa.array(members[ballots.member[is_target]]))
    for label, code in CHOICE_CODES.items():
        support = ((choices == code) @ weight_matrix)[
            ballots.voting[is_target], ballots.member[is_target]
        ]
        result = result.append_column(label, pa.array(support.astype(np.int64)))
    return result


def impute_choices(
    training: DataFrame, targets: DataFrame, tile_size: TileSize, stage: Stage
) -> DataFrame:
    """Unpack the ballots in ``targets`` and add a ``predicted`` choice, learned from ``training`` only.

    Falls back to the voting's majority for members with no training data, and to YES for votings with none.
    Tiling only partitions the sums: every member panel is paired with every colleague panel.
    """
    grids = stage(
        tiles.compute_tile_grids(
            training.unionByName(targets, allowMissingColumns=True), ["term"], tile_size
        )
    )
    examples = tiles.with_tiles(training, grids, ["term"]).withColumn(
        "code", tiles.choice_code(F.col("vote"))
    )
    examples = examples.withColumnRenamed("panel", "voting_panel").withColumn(
        "asking_panel", tiles.explode_range("n_panels")
    )
    queries = tiles.with_tiles(targets, grids, ["term"]).withColumn("code", F.lit(0))
    queries = queries.withColumnRenamed("panel", "asking_panel").withColumn(
        "voting_panel", tiles.explode_range("n_panels")
    )
    ballots = examples.unionByName(queries, allowMissingColumns=True).drop(
        "vote", "n_panels", "n_slices"
    )
    weights = stage(_learn_colleague_weights(training, grids, tile_size)).withColumn(
        "slice", tiles.explode_range("n_slices")
    )
    support = (
        ballots.groupBy(_TILE_KEY)
        .cogroup(weights.groupBy(_TILE_KEY))
        .applyInArrow(_compute_support, _SUPPORT_SCHEMA)
    )
    predicted = _argmax_choice({label: F.sum(label) for label in CHOICES})
    return support.groupBy(*BALLOT_KEY, "actual").agg(predicted.alias("predicted"))


def predict_ballots(
    ballots: DataFrame, voting_meta: DataFrame, tile_size: TileSize = DEFAULT_TILE_SIZE
) -> Evaluation:
    """Predict a 10% holdout of the cast electronic ballots and impute a choice for every absence.

    The baseline predicts each voting's most frequent choice in the training set.
    """
    vote = F.col("vote")
    is_target = (vote == ABSENT) | is_held_out(10, "sitting", "vote_id", "mp_id")
    flagged = ballots.where(is_cast(vote) | (vote == ABSENT)).select(
        *BALLOT_KEY, vote, is_target.alias("is_wanted")
    )
    packed = materialize(
        semi_join_electronic_votings(pack_bitmaps(flagged), voting_meta)
    )
    training = packed.where(~F.col("is_wanted")).drop("is_wanted")
    targets = (
        packed.where("is_wanted")
        .withColumn("actual", F.nullif(vote, F.lit(ABSENT)))
        .drop("vote", "is_wanted")
    )
    with staging(ballots.sparkSession) as stage:
        predictions = materialize(impute_choices(training, targets, tile_size, stage))

    majority = _argmax_choice(
        {label: count_set_bits(vote == label) for label in CHOICES}
    )
    majorities = training.groupBy(VOTING_KEY).agg(majority.alias("majority"))
    baseline = F.coalesce("majority", F.lit(YES))
    metrics = accuracy(
        predictions.join(majorities, VOTING_KEY, "left"),
        "actual",
        "predicted",
        baseline,
    )
    return Evaluation(predictions, metrics)
