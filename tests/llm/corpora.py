"""Helpers for building small test corpora. All texts defined here are synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows
from tests.samples import make_arrow_table, make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "  two\twords \n",
    "12 345 %%% ...",
    "ÉCOLE École école İ ß ǅ",
    "no\u00a0break\u2003em\u0085next\x1cunit\x00nul",
    "emoji 😀😀 and 漢字かな e\u0301",
    "It's   they'RE  <|endoftext|> \n\n end ",
]

# Names that collide with the operators' internal or output columns, plus some that need quoting.
_CONFLICTING_COLUMNS = "score SCORE key size origin epoch spans repeats version label notices token_ids decoded n_words kept_text"
_CONFLICTING_COLUMNS += " lang_pred locator document digest bits block_0 count signature buckets _metadata file row a.b c`d"


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a documents DataFrame from tuples in column order, filling omitted columns with null."""
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in _CONFLICTING_COLUMNS.split()
            if name != "score"
        ),
    )


def write_documents(
    output_dir: Path, rows: Iterable, file_name: str = "documents.parquet"
) -> str:
    """Write documents to a single Parquet file in ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(StructType.fromDDL(DOCUMENT_SCHEMA), rows),
        output_dir / file_name,
    )
    return str(output_dir)


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_words(
    rng: random.Random, n: int, alphabet: str = "abcdefghijklmnopé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, table_name: str = "documents"
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
