"""Build the four silver tables from accepted files or from the flat archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.labels import label_columns
from rollcall.functions.names import person_id
from rollcall.operators.documents import explode_valid_entries
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.schemas import BALLOT_KEY, SILVER_SCHEMAS, VOTING_KEY

# Maps archive header columns to their silver names, where the two differ.
ARCHIVE_HEADER_COLUMN_MAP = {
    "vote_date": "date",
    "yes_votes": "yes",
    "no_votes": "no",
    "abstain_votes": "abstain",
}


def extract_members(rosters: DataFrame) -> DataFrame:
    """Extract members from accepted roster files, in the archive's ``members`` schema."""
    return explode_valid_entries(rosters, "term")


def extract_ballots(votings: DataFrame) -> DataFrame:
    """Extract ballots from accepted voting files, in the archive's ``ballots`` schema."""
    return explode_valid_entries(votings, *VOTING_KEY).drop("options")


def extract_list_choices(votings: DataFrame) -> DataFrame:
    """Extract options with a label and number from accepted voting files, in the archive's ``list_choices`` schema."""
    options = explode_valid_entries(votings, *VOTING_KEY).select(
        *BALLOT_KEY, "club", F.inline("options")
    )
    return options.dropna(subset=["option_number", "vote"])


def mps(members: DataFrame) -> DataFrame:
    """Return one row per term and member, with a ``person_id`` that identifies the person across terms."""
    person_id_col = person_id(
        F.col("first_name"), F.col("last_name"), F.col("birth_date")
    )
    return members.withColumn("person_id", person_id_col).select(
        SILVER_SCHEMAS["mps"].names
    )


def voting_meta(votings: DataFrame) -> DataFrame:
    """Return one header row per voting, from accepted voting files or from the archive's ``votings``."""
    return votings.withColumnsRenamed(ARCHIVE_HEADER_COLUMN_MAP).select(
        SILVER_SCHEMAS["voting_meta"].names
    )


def _normalize_to_silver(df: DataFrame, table_name: str, rules: Rules) -> DataFrame:
    labelled = df.select(
        "*",
        F.col("club").alias("club_at_vote"),
        *label_columns(F.col("vote"), rules.kept_labels)
    )
    return labelled.select(SILVER_SCHEMAS[table_name].names)


def build_votes(ballots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the ``votes`` table, with one labelled row per voting and member."""
    return _normalize_to_silver(ballots, "votes", rules)


def votes_on_list(list_choices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the ``votes_on_list`` table, with one labelled row per voting, member and option."""
    return _normalize_to_silver(list_choices, "votes_on_list", rules)


def to_archive_format(df: DataFrame) -> DataFrame:
    """Convert ``votes`` or ``votes_on_list`` back to the flat archive schema, with the raw ``club`` and ``vote``."""
    return df.drop("vote_normalized", "did_vote").withColumnsRenamed(
        {"club_at_vote": "club", "vote_raw": "vote"}
    )
