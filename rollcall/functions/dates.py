"""Strict date parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d\z"


def vote_day(date: Column) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    return F.when(date.rlike(_DATE_PATTERN), F.substring(date, 1, 10).try_cast("date"))


def parse_epoch_seconds(date: Column) -> Column:
    """Parse a wall-clock time as UTC epoch seconds; null unless it is exactly a valid yyyy-MM-ddTHH:mm:ss."""
    utc_timestamp = F.concat(date, F.lit("Z")).try_cast("timestamp_ltz")
    return F.when(date.rlike(_DATETIME_PATTERN), F.unix_seconds(utc_timestamp))


def _add_to_epoch(unit: str, amount: Column) -> Column:
    return F.timestamp_add(unit, amount, F.lit("1970-01-01").cast("timestamp_ntz"))


def format_epoch_seconds(epoch_seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM-ddTHH:mm:ss. Inverse of :func:`parse_epoch_seconds`."""
    return F.replace(
        _add_to_epoch("SECOND", epoch_seconds).cast("string"), F.lit(" "), F.lit("T")
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return _add_to_epoch("MICROSECOND", F.unix_micros(timestamp))
