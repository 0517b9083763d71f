"""Infer a member's club from their voting record alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.labels import CHOICES
from rollcall.models.evaluation import Evaluation, accuracy, is_held_out
from rollcall.operators.packing import (
    count_set_bits,
    repartition_by_voting_range,
    merge_bitmaps,
    split_by_member_attributes,
    unpack_bitmaps,
)
from rollcall.operators.skew import join_aggregate
from rollcall.schemas import MEMBER_KEY, VOTING_KEY
from rollcall.sources.scratch import materialize

# Additive smoothing: a pseudocount per club and choice that avoids zero probabilities.
_SMOOTHING = 0.5


def _club_sizes(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("term", "club").agg(F.count("*").alias("club_size"))


def _best_club(
    df: DataFrame, key: list[str], score_col: str, output_col: str
) -> DataFrame:
    return df.groupBy(key).agg(
        F.min(F.struct(-F.col(score_col), "club"))["club"].alias(output_col)
    )


def classify_members(
    choices: DataFrame, labelled: DataFrame, unlabelled: DataFrame
) -> DataFrame:
    """Add each ``unlabelled`` member's most probable club, given their choices, as ``predicted_club``.

    Uses naive Bayes with one feature per voting, trained on the ``club`` of the ``labelled`` members.
    Falls back to the term's ``largest_club`` when there is no evidence. Terms without labelled
    members produce no rows.
    """
    vote = F.col("vote")
    # Likelihoods are relative to a uniform distribution, so a voting that a club missed contributes zero.
    uniform_count = count_set_bits() / len(CHOICES) + _SMOOTHING
    log_ratios = (
        split_by_member_attributes(choices, labelled)
        .groupBy(*VOTING_KEY, "club")
        .agg(
            *(
                F.log(
                    (count_set_bits(vote == choice) + _SMOOTHING) / uniform_count
                ).alias(choice)
                for choice in CHOICES
            )
        )
    )
    weight = F.coalesce(*(F.when(vote == choice, F.col(choice)) for choice in CHOICES))
    choices_with_ratios = split_by_member_attributes(
        choices, unlabelled.select(MEMBER_KEY)
    ).join(log_ratios, VOTING_KEY)
    ballots = unpack_bitmaps(
        repartition_by_voting_range(choices_with_ratios.withColumn("weight", weight))
    )
    log_likelihoods = ballots.groupBy(*MEMBER_KEY, "club").agg(
        F.sum("weight").alias("fit")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    log_posterior = F.round(F.col("fit") + F.log("club_size"), 6)
    scores = join_aggregate(
        log_likelihoods, _club_sizes(labelled), ["term", "club"]
    ).withColumn("score", log_posterior)
    largest_clubs = _best_club(
        _club_sizes(labelled), ["term"], "club_size", "largest_club"
    )
    return (
        join_aggregate(unlabelled, largest_clubs, ["term"])
        .join(
            _best_club(scores, MEMBER_KEY, "score", "predicted_club"),
            MEMBER_KEY,
            "left",
        )
        .withColumn("predicted_club", F.coalesce("predicted_club", "largest_club"))
    )


def infer_clubs(choices: DataFrame, mps: DataFrame) -> Evaluation:
    """Infer a club for voting members without one on the roster, and for a 20% holdout of the rest."""
    choices = materialize(choices)
    roster = mps.select(*MEMBER_KEY, "club").distinct()
    voters = materialize(
        unpack_bitmaps(merge_bitmaps(choices, "term")).join(roster, MEMBER_KEY, "left")
    )
    is_labelled = F.isnotnull("club") & ~is_held_out(5, "mp_id")
    unlabelled = voters.filter(~is_labelled).withColumnRenamed("club", "actual_club")
    predictions = materialize(
        classify_members(choices, voters.filter(is_labelled), unlabelled)
    )
    metrics = accuracy(
        predictions, "actual_club", "predicted_club", baseline=F.col("largest_club")
    )
    return Evaluation(
        predictions.select(*MEMBER_KEY, "actual_club", "predicted_club"), metrics
    )
