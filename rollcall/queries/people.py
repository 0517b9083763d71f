"""Entity resolution queries for people and clubs across terms."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import identity
from rollcall.plans.publishing import publish_parquet
from rollcall.record import VotingRecord
from rollcall.sources.scratch import create_result_folder


def name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's identity hash and the name keys it is derived from."""
    return identity.name_keys(VotingRecord.open(spark, data_dir).mps)


def identity_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identity hashes shared by multiple members of the same term."""
    return identity.identity_collisions(VotingRecord.open(spark, data_dir).mps)


def identity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of identity hashes that probably belong to the same person."""
    return identity.identity_candidates(VotingRecord.open(spark, data_dir).mps)


def identity_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the mapping from each identity hash to the person's canonical identity."""
    clusters = identity.identity_clusters(VotingRecord.open(spark, data_dir).mps)
    return publish_parquet(
        clusters, create_result_folder(spark, store_dir, "identity-clusters")
    )


def term_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people in each term who also served in the previous term."""
    return identity.term_turnover(VotingRecord.open(spark, data_dir).mps)


def club_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each club's parent and origin in earlier terms, based on membership overlap."""
    return identity.club_lineage(VotingRecord.open(spark, data_dir).mps)
