"""Helpers for order-insensitive result comparison and for running the reference SQL in DuckDB."""

import math
from collections import defaultdict
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rollcall.queries.sql import build_statement
from rollcall.schemas import INPUT_SCHEMAS


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def sorted_rows(source, *columns: str) -> list[tuple]:
    """Return the rows of a DataFrame or list as sorted tuples. ``columns`` optionally projects a DataFrame."""
    if isinstance(source, DataFrame):
        source = (source.select(*columns) if columns else source).collect()
    return sorted(map(_to_nested_tuples, source), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(name: str, data_dir: Path | str) -> list[tuple]:
    """Run the named reference SQL statement in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_statement(name)).fetchall()


def load_cast_choices(data_dir: Path | str) -> dict[int, dict[tuple, dict[int, str]]]:
    """Load the cast electronic ballots as ``{term: {(sitting, vote_id): {mp_id: vote}}}``."""
    choices_by_term = defaultdict(lambda: defaultdict(dict))
    for term, sitting, vote_id, mp_id, _, vote, did_vote in fetch_sql_rows(
        "electronic_ballots", data_dir
    ):
        if did_vote:
            choices_by_term[term][sitting, vote_id][mp_id] = vote
    return choices_by_term


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that ``result_df`` has the same columns, primitive types and rows as ``sql`` returns in DuckDB."""
    duckdb_to_spark_types = {
        "BIGINT": "bigint",
        "INTEGER": "int",
        "DOUBLE": "double",
        "VARCHAR": "string",
        "BOOLEAN": "boolean",
    }
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        for (name, spark_type), sql_type in zip(result_df.dtypes, expected.types):
            assert spark_type == duckdb_to_spark_types.get(
                str(sql_type), spark_type
            ), name
        assert_same_rows(result_df, expected.fetchall())
