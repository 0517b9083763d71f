"""Queries that fit models. Those with a held-out test set also write and log evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.models import (
    ballots,
    clubs,
    drift,
    factions,
    forecasts,
    positions,
    subjects,
)
from rollcall.plans.publishing import publish_evaluation
from rollcall.record import VotingRecord
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.sources.scratch import create_result_folder


def ideal_points(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each member's ideal point on the main voting dimension of their term."""
    return positions.ideal_points(VotingRecord.open(spark, data_dir, rules).choices)


def ideal_point_drift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each member's ideal point per year, on a scale aligned across successive terms."""
    record = VotingRecord.open(spark, data_dir, rules)
    return drift.ideal_point_drift(record.choices, record.voting_meta, record.mps)


def club_factions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Identify the two main factions in each club with at least six voting members."""
    record = VotingRecord.open(spark, data_dir, rules)
    return factions.club_factions(record.choices, record.mps)


def predict_ballots(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict the vote for every absence and every held-out ballot."""
    record = VotingRecord.open(spark, data_dir)
    evaluation = ballots.predict_ballots(record.ballots, record.voting_meta)
    return publish_evaluation(
        evaluation, create_result_folder(spark, store_dir, "ballot-model")
    )


def predict_outcomes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each held-out motion passes, based on its text."""
    evaluation = forecasts.predict_outcomes(
        VotingRecord.open(spark, data_dir).voting_meta
    )
    return publish_evaluation(
        evaluation, create_result_folder(spark, store_dir, "outcome-model")
    )


def predict_return(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each held-out member serves in the next term."""
    record = VotingRecord.open(spark, data_dir)
    evaluation = forecasts.predict_return(record.mps, record.ballots)
    return publish_evaluation(
        evaluation, create_result_folder(spark, store_dir, "return-model")
    )


def infer_clubs(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    store_dir: str | None = None,
) -> DataFrame:
    """Infer a club for each unaffiliated, unlisted or held-out member from their votes."""
    record = VotingRecord.open(spark, data_dir, rules)
    evaluation = clubs.infer_clubs(record.choices, record.mps)
    return publish_evaluation(
        evaluation, create_result_folder(spark, store_dir, "club-model")
    )


def voting_subjects(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract policy subjects from the voting texts and compute each club's cohesion per subject."""
    record = VotingRecord.open(spark, data_dir, rules)
    return subjects.cohesion_by_subject(
        record.party_lines, subjects.discover_subjects(record.voting_meta)
    )
