"""Queries on club cohesion, club membership and voting outcomes."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import cohesion, lines, outcomes, power, sequences
from rollcall.plans.publishing import publish_json
from rollcall.record import VotingRecord
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.sources.scratch import create_result_folder, staging


def cohesion_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the cohesion of each club in each voting."""
    return cohesion.cohesion_report(
        VotingRecord.open(spark, data_dir, rules).party_lines
    )


def club_cohesion_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate cohesion by club and term."""
    return cohesion.club_cohesion_summary(
        VotingRecord.open(spark, data_dir, rules).party_lines
    )


def cohesion_trend(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each club's monthly cohesion and its three-month trend."""
    record = VotingRecord.open(spark, data_dir, rules)
    return cohesion.cohesion_trend(record.party_lines, record.voting_meta)


def strict_threshold_sweep(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate strict party lines and loyalty per term at thresholds from 40 to 90 percent."""
    return cohesion.strict_threshold_sweep(
        VotingRecord.open(spark, data_dir, rules).party_lines
    )


def approx_cohesion_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute approximate lower quantiles of cohesion, per term and overall."""
    return cohesion.approx_cohesion_quantiles(
        VotingRecord.open(spark, data_dir, rules).party_lines
    )


def term_reports(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    store_dir: str | None = None,
) -> DataFrame:
    """Write one JSON report per term, with summary metrics and a nested list of clubs."""
    with staging(spark) as stage:
        electronic = stage(VotingRecord.open(spark, data_dir, rules).electronic)
        reports = cohesion.term_reports(electronic, lines.party_lines(electronic))
        return publish_json(
            reports, create_result_folder(spark, store_dir, "term-reports")
        )


def club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each member's club membership history from their ballots."""
    return sequences.compute_club_spells(VotingRecord.open(spark, data_dir).ballots)


def club_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member transfers between clubs in each term."""
    return sequences.count_club_transfers(club_spells(spark, data_dir))


def voting_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of passed motions and the closest voting for each sitting."""
    return outcomes.summarize_voting_outcomes(
        VotingRecord.open(spark, data_dir).voting_meta
    )


def decisive_rebellions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find votings where votes against the party line changed the outcome."""
    return outcomes.find_decisive_rebellions(
        VotingRecord.open(spark, data_dir, rules).party_lines
    )


def club_walkouts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find votings where a club did not participate while the others voted."""
    return outcomes.find_club_walkouts(
        VotingRecord.open(spark, data_dir, rules).electronic
    )


def winning_coalitions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count how often each set of clubs formed the winning side."""
    return outcomes.count_winning_coalitions(
        VotingRecord.open(spark, data_dir, rules).party_lines
    )


def agenda_item_positions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each club's position on each bill or other agenda item, with the outcome of the item's last voting."""
    record = VotingRecord.open(spark, data_dir, rules)
    return outcomes.compute_agenda_item_positions(
        record.party_lines, record.voting_meta
    )


def club_voting_power(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each club's seat share with its voting power and the outcomes in which it was pivotal."""
    return power.compute_club_voting_power(
        VotingRecord.open(spark, data_dir, rules).party_lines
    )


def list_vote_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tally and rank of each option in each list voting."""
    return outcomes.compute_list_vote_results(
        VotingRecord.open(spark, data_dir).list_choices
    )
