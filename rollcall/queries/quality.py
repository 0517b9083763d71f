"""Data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import quality, sequences
from rollcall.record import VotingRecord
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.schemas import ARCHIVE_KEYS, SILVER_KEYS
from rollcall.sources.inputs import read_input
from rollcall.sources.layers import Layer


def _read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the four tables of a silver layer or archive, keyed by name."""
    layer = Layer.silver(spark, data_dir)
    if layer.status().job:
        return {name: layer.read(name) for name in SILVER_KEYS}
    return {name: read_input(spark, data_dir, name) for name in ARCHIVE_KEYS}


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return quality.row_counts(_read_stored_tables(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and blank strings per stored table, term and column."""
    return quality.table_profile(_read_stored_tables(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the stored tables."""
    return quality.duplicate_keys(
        _read_stored_tables(spark, data_dir), ARCHIVE_KEYS | SILVER_KEYS
    )


def label_census(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Profile raw labels and their cleaned values by voting kind."""
    record = VotingRecord.open(spark, data_dir)
    return quality.label_census(
        record.ballots, record.list_choices, record.voting_meta, rules
    )


def broken_references(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find orphaned ballots with no header or roster entry, and headers or members with no ballots."""
    record = VotingRecord.open(spark, data_dir)
    return quality.broken_references(
        record.ballots, record.voting_meta, record.mps, rules
    )


def reconcile_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each electronic voting's reported totals with its ballot counts."""
    record = VotingRecord.open(spark, data_dir)
    return quality.reconcile_totals(record.voting_meta, record.ballots, rules)


def numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing voting numbers in each sitting."""
    return sequences.find_numbering_gaps(VotingRecord.open(spark, data_dir).voting_meta)
