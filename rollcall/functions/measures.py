"""Percentage, majority and agreement metrics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.labels import is_cast


def pct(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def rounded_pct(part: Column, total: Column) -> Column:
    """Return a percentage rounded to two decimals, as stored in the gold tables, or null if ``total`` is 0.

    Dividing before scaling is part of the metric's definition: 23 of 160 is 14.37, not 14.38.
    """
    return F.round(F.try_divide(part, total) * 100, 2)


def rounded_pct_above(part: Column, total: Column, threshold: float) -> Column:
    """Return whether :func:`rounded_pct` exceeds ``threshold``. Rounding is slow, so only round near the threshold."""
    margin = pct(part, total) - threshold
    return F.when(F.abs(margin) > 0.01, margin > 0).otherwise(
        rounded_pct(part, total) > threshold
    )


def plurality_label(counts: Mapping[str, Column]) -> Column:
    """Return the label with the highest count, or null on a tie."""
    candidates = [
        F.when(
            count
            > F.greatest(
                *(
                    other_count
                    for other, other_count in counts.items()
                    if other != label
                )
            ),
            label,
        )
        for label, count in counts.items()
    ]
    return F.coalesce(*candidates)


def agrees_with(vote: Column, reference_vote: Column) -> Column:
    """Return whether ``vote`` matches ``reference_vote``, or null if either is not a cast vote (e.g. TIE)."""
    return F.when(is_cast(vote) & is_cast(reference_vote), vote == reference_vote)


def has_passed() -> Column:
    """Return whether a voting header's YES count reaches the required majority, or null if either is missing."""
    return F.col("yes") >= F.col("majority_vote")
