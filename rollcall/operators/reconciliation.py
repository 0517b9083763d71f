"""Reconcile per-term ballot counts across layers to detect missing, duplicate or stale rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.documents import (
    BAD_MEMBER_ID,
    REPEATED_MEMBER,
    file_version,
    filter_valid_files,
)
from rollcall.operators.lines import filter_electronic_votings
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.schemas import VOTING_KEY


def count_raw_records(parsed: DataFrame) -> DataFrame:
    """Count valid voting files and their total, superseded and rejected ballots per term."""
    rejected = F.filter(
        "entries", lambda entry: entry["fault"].isin(BAD_MEMBER_ID, REPEATED_MEMBER)
    )
    count_cols = {
        "n_raw": F.zeroifnull(F.array_size("entries")),
        "n_rejected": F.zeroifnull(F.array_size(rejected)),
    }
    latest = F.max(F.struct(file_version(), *count_cols)).alias("latest")
    valid_files = filter_valid_files(parsed).withColumns(count_cols)
    voting_counts = valid_files.groupBy(VOTING_KEY).agg(
        F.count("*").alias("n_files"), F.sum("n_raw").alias("n_raw"), latest
    )
    return voting_counts.groupBy("term").agg(
        F.sum("n_files").alias("n_files"),
        F.sum("n_raw").alias("n_raw"),
        F.sum(F.col("n_raw") - F.col("latest.n_raw")).alias("n_superseded"),
        F.sum("latest.n_rejected").alias("n_rejected"),
    )


def count_silver_ballots(
    votes: DataFrame, voting_meta: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count silver ballots per term, both in total and for votings excluded from the gold layer."""
    electronic_votings = (
        filter_electronic_votings(voting_meta, rules)
        .select(*VOTING_KEY, "kind")
        .distinct()
    )
    voting_counts = (
        votes.groupBy(VOTING_KEY).count().join(electronic_votings, VOTING_KEY, "left")
    )
    n_excluded = F.sum(F.when(F.isnull("kind"), F.col("count")))
    return voting_counts.groupBy("term").agg(
        F.sum("count").alias("n_silver"), n_excluded.alias("n_not_electronic")
    )


def count_gold_ballots(
    loyalty_facts: DataFrame, party_lines: DataFrame, mp_career: DataFrame
) -> list[DataFrame]:
    """Return per-term ballot counts for each of the three given gold tables."""
    n_no_roster = F.count_if(F.isnull("person_id")).alias("n_no_roster")
    return [
        loyalty_facts.groupBy("term").agg(F.count("*").alias("n_gold"), n_no_roster),
        party_lines.groupBy("term").agg(F.sum("total_count").alias("n_tallied")),
        mp_career.groupBy("term").agg(F.sum("n_votes_total").alias("n_career")),
    ]


def reconcile_counts(raw_counts: DataFrame, *table_counts: DataFrame) -> DataFrame:
    """Join all counts for each term that has raw files, and flag the terms that reconcile as ``balanced``."""
    term_counts = raw_counts
    for counts in table_counts:
        term_counts = term_counts.join(counts, "term", "left")
    n_silver = F.col("n_silver")
    n_gold = F.col("n_gold")
    is_balanced = (
        (F.col("n_raw") == F.col("n_superseded") + F.col("n_rejected") + n_silver)
        & (n_silver == F.col("n_not_electronic") + n_gold)
        & (n_gold == F.col("n_tallied"))
        & (n_gold == F.col("n_career"))
    )
    return term_counts.fillna(0).withColumn("balanced", is_balanced)
