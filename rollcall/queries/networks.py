"""Similarity and network queries on members, clubs and votings."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import networks, similarity
from rollcall.operators.similar_votings import find_similar_votings
from rollcall.record import VotingRecord
from rollcall.rules import DEFAULT_RULES, Rules


def member_similarity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute pairwise voting agreement between the members of each term."""
    return similarity.compute_member_similarity(
        VotingRecord.open(spark, data_dir, rules).pairs
    )


def nearest_members(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each member's five nearest neighbours by voting similarity."""
    record = VotingRecord.open(spark, data_dir, rules)
    return similarity.nearest_members(record.pairs, record.mps)


def voting_blocs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect groups of members who vote together, regardless of club."""
    return networks.detect_voting_blocs(VotingRecord.open(spark, data_dir, rules).pairs)


def member_centrality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each member's PageRank in their term's nearest-neighbour graph."""
    return networks.compute_member_centrality(
        VotingRecord.open(spark, data_dir, rules).choices
    )


def club_agreement_matrix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute pairwise party line agreement between the clubs of each term."""
    return similarity.compute_club_agreement_matrix(
        VotingRecord.open(spark, data_dir, rules).party_lines
    )


def co_rebellion_pairs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pairs of members of a club who repeatedly rebel in the same votings."""
    return similarity.find_co_rebellion_pairs(
        VotingRecord.open(spark, data_dir, rules).lined
    )


def approx_similar_votings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each voting to another in the same term with nearly identical ballots, if one exists."""
    return find_similar_votings(VotingRecord.open(spark, data_dir, rules).choices)
