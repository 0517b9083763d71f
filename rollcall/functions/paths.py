"""Source endpoints and raw landing paths for documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Document types.
ROSTER = "roster"
VOTING = "voting"

# Templates for source endpoints and raw landing paths. Format arguments: 1 = term, 2 = sitting, 3 = vote id.
TERMS_RESOURCE = "term"
SITTINGS_RESOURCE = "term%1$s/proceedings"
VOTINGS_RESOURCE = "term%1$s/votings/%2$s"
ROSTER_RESOURCE = "term%1$s/MP"
VOTING_RESOURCE = "term%1$s/votings/%2$s/%3$s"
ROSTER_PATH = "mps/%1$s/term%1$s_mps.json"
VOTING_PATH = "votings/%1$s/proceeding/term%1$s_proceeding%2$s_vote%3$s.json"


def _format_by_doc_type(roster_format: str, voting_format: str) -> Column:
    roster = F.format_string(roster_format, "term")
    voting = F.format_string(voting_format, "term", "sitting", "vote_id")
    return F.when(F.col("doc_type") == ROSTER, roster).otherwise(voting)


def resource() -> Column:
    """Build the relative source endpoint from ``doc_type``, ``term``, ``sitting`` and ``vote_id``."""
    return _format_by_doc_type(ROSTER_RESOURCE, VOTING_RESOURCE)


def landing_path() -> Column:
    """Build the raw landing path from ``doc_type``, ``term``, ``sitting`` and ``vote_id``."""
    return _format_by_doc_type(ROSTER_PATH, VOTING_PATH)


def _extract_file_name_number(path: Column, pattern: str) -> Column:
    return F.regexp_extract(F.substring_index(path, "/", -1), pattern, 1).try_cast(
        "bigint"
    )


def file_term(path: Column) -> Column:
    """Extract N from a file name starting with ``termN``, or return null. Directory names are ignored."""
    return _extract_file_name_number(path, r"^term(\d+)")


def roster_term(path: Column) -> Column:
    """Extract N from a file name that exactly matches ``termN_mps.json``, or return null."""
    return _extract_file_name_number(path, r"^term(\d+)_mps\.json\z")
