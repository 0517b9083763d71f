"""Streaming queries that process all available input into live tables and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.schemas import VOTING_KEY
from rollcall.sources.inputs import read_input, stream_input
from rollcall.sources.scratch import create_scratch_folder
from rollcall.streaming.ballots import (
    LiveCompleteness,
    LiveParticipation,
    LivePartyLines,
)
from rollcall.streaming.files import LiveVotes, RebellionAlerts
from rollcall.streaming.headers import LiveDailyActivity, LiveVotingBlocks


def stream_silver_votes(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    store_dir: str | None = None,
) -> DataFrame:
    """Update the silver ballots as voting files and their corrections land."""
    live = LiveVotes(
        spark, store_dir or create_scratch_folder(spark, "live-votes"), rules
    )
    return live.catch_up(stream_input(spark, data_dir, "voting_files"))


def stream_rebellion_alerts(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    store_dir: str | None = None,
) -> DataFrame:
    """Log an alert for every vote against a strict party line as voting files land."""
    live = RebellionAlerts(
        spark, store_dir or create_scratch_folder(spark, "alerts"), rules
    )
    return live.catch_up(stream_input(spark, data_dir, "voting_files"))


def stream_party_lines(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    store_dir: str | None = None,
) -> DataFrame:
    """Update each club's tally and party line as ballots arrive."""
    headers = read_input(spark, data_dir, "votings")
    live = LivePartyLines(
        spark, store_dir or create_scratch_folder(spark, "live-lines"), headers, rules
    )
    tally_cols = ["yes_count", "no_count", "abstain_count", "total_count"]
    return live.catch_up(stream_input(spark, data_dir, "ballots")).select(
        *VOTING_KEY,
        "club_at_vote",
        *tally_cols,
        "cohesion_voted",
        "party_line_simple",
        "party_line_strict"
    )


def stream_member_participation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each member's attendance and current club as ballots arrive."""
    live = LiveParticipation(
        spark, store_dir or create_scratch_folder(spark, "live-participation")
    )
    return live.catch_up(stream_input(spark, data_dir, "ballots"))


def stream_daily_activity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update daily voting counts as headers arrive, without dropping late data."""
    live = LiveDailyActivity(
        spark, store_dir or create_scratch_folder(spark, "live-activity")
    )
    return live.catch_up(stream_input(spark, data_dir, "votings"))


def stream_voting_blocks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group back-to-back votings into blocks as headers arrive."""
    live = LiveVotingBlocks(
        spark, store_dir or create_scratch_folder(spark, "live-blocks")
    )
    return live.catch_up(stream_input(spark, data_dir, "votings"))


def stream_complete_votings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track which votings are complete as headers and ballots arrive on separate streams."""
    live = LiveCompleteness(
        spark, store_dir or create_scratch_folder(spark, "live-completeness")
    )
    return live.catch_up(
        stream_input(spark, data_dir, "votings"),
        stream_input(spark, data_dir, "ballots"),
    )
