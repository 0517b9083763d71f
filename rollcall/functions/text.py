"""Word tokenization for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_words(*columns: str) -> Column:
    """Extract lowercase words (runs of letters) from the given columns, skipping nulls."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *columns)), F.lit(r"[\p{L}\p{M}]+"), 0
    )
