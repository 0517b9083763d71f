"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def quoted_col(df: DataFrame, name: str) -> Column:
    """Return a column of ``df`` by its literal name, which may contain dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns of ``df`` except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [quoted_col(df, name) for name in df.columns if name.lower() not in excluded]


def text_or_empty(text: Column) -> Column:
    """Cast to string, replacing null with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("bigint")
