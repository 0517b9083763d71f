"""Queries on member attendance and loyalty."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import loyalty, participation, sequences, sketches
from rollcall.plans.publishing import publish_parquet
from rollcall.record import VotingRecord
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.sources.scratch import materialize, create_result_folder


def attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ballots and attendance per member, and register the ``votes_enriched`` temp view for SQL queries."""
    record = VotingRecord.open(spark, data_dir)
    record.register_views("votes_enriched")
    return participation.compute_attendance(record.ballots, record.mps)


def lowest_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 members who attended the fewest votings of their term."""
    record = VotingRecord.open(spark, data_dir)
    return participation.find_lowest_attendance(
        participation.compute_attendance(record.ballots, record.mps)
    )


def preview_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 ballots with member names."""
    record = VotingRecord.open(spark, data_dir)
    return participation.preview_votes(record.ballots, record.mps)


def presence_without_voting(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each member's electronic ballots by category, keeping PRESENT as a separate label."""
    return participation.count_ballots_by_category(
        VotingRecord.open(spark, data_dir, rules).without_clubs
    )


def participation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up participation by sitting, club and term, with a grand total."""
    return participation.compute_participation_rollup(
        VotingRecord.open(spark, data_dir).ballots
    )


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's longest streak of consecutive absences."""
    return sequences.compute_absence_streaks(VotingRecord.open(spark, data_dir).ballots)


def approx_distinct_people(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write yearly sketches and use them to estimate distinct voter counts, per year and overall."""
    record = VotingRecord.open(spark, data_dir)
    yearly = sketches.build_yearly_sketches(
        record.ballots, record.voting_meta, record.mps
    )
    return sketches.estimate_periods(
        publish_parquet(
            yearly, create_result_folder(spark, store_dir, "yearly-sketches")
        )
    )


def cast_ballots_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every cast ballot with its club's simple party line."""
    return loyalty.cast_ballots_report(VotingRecord.open(spark, data_dir, rules).lined)


def loyalty_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report cast ballots and loyalty to the simple party line, by person and term."""
    return loyalty.loyalty_report(VotingRecord.open(spark, data_dir, rules).mp_career)


def top_agreement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ten highest agreement rates between a person and a club."""
    return loyalty.top_agreement(
        VotingRecord.open(spark, data_dir, rules).mp_vs_all_parties
    )


def closest_other_club(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each person's own club and the other club they agree with most."""
    return loyalty.closest_other_club(
        VotingRecord.open(spark, data_dir, rules).mp_vs_all_parties
    )


def member_scorecards(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each member's participation and loyalty ranks, with their club's median loyalty."""
    return loyalty.member_scorecards(
        materialize(VotingRecord.open(spark, data_dir, rules).mp_career)
    )


def loyalty_by_background(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate participation and loyalty by province, education and profession."""
    record = VotingRecord.open(spark, data_dir, rules)
    return loyalty.loyalty_by_background(record.lined, record.mps)


def leave_one_out_loyalty(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure each member's loyalty to the party line computed without their own ballot."""
    return loyalty.leave_one_out_loyalty(
        VotingRecord.open(spark, data_dir, rules).lined
    )


def top_rebels(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the three members of each club who voted against its strict party line most often."""
    record = VotingRecord.open(spark, data_dir, rules)
    return loyalty.top_rebels(record.lined, record.mps)


def person_careers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate each person's participation and loyalty across all their terms."""
    record = VotingRecord.open(spark, data_dir, rules)
    return loyalty.person_careers(record.lined, record.mps)
