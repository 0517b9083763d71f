"""Ballot labels. Comparisons are case- and whitespace-sensitive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ballot labels in the source data.
YES = "YES"
NO = "NO"
ABSTAIN = "ABSTAIN"
ABSENT = "ABSENT"
PRESENT = "PRESENT"

# Derived labels: OTHER for an unrecognized ballot, TIE for the party line of an evenly split club.
OTHER = "OTHER"
TIE = "TIE"

CHOICES = (YES, NO, ABSTAIN)
PRESERVED_LABELS = (YES, NO, ABSTAIN, ABSENT)


def normalize_vote(
    vote: Column, kept_labels: Sequence[str] = PRESERVED_LABELS
) -> Column:
    """Map any label not in ``kept_labels``, including null, to OTHER."""
    return F.when(vote.isin(*kept_labels), vote).otherwise(OTHER)


def is_cast(vote: Column) -> Column:
    """Return whether the member cast a vote. Abstaining counts as voting. Never null."""
    return vote.isNotNull() & vote.isin(*CHOICES)


def is_attended(vote: Column) -> Column:
    """Return whether the ballot has any label other than ABSENT. Never null."""
    return vote.isNotNull() & (vote != ABSENT)


def label_columns(
    vote: Column, kept_labels: Sequence[str] = PRESERVED_LABELS
) -> list[Column]:
    """Build the ``vote_raw``, ``vote_normalized`` and ``did_vote`` columns used in stored tables."""
    return [
        vote.alias("vote_raw"),
        normalize_vote(vote, kept_labels).alias("vote_normalized"),
        is_cast(vote).alias("did_vote"),
    ]
