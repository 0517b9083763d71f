"""Inspect and profile raw files, regardless of their schema or whether they pass validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.json_values import (
    field_source,
    unescape_non_ascii,
    with_parsed_root,
)
from rollcall.operators.documents import unreadable_reason

PROCESSED = "processed"
NO_VOTES_KEY = "no_votes_key"
ERROR = "error"

# Maps Spark variant type names to JSON types. All unlisted types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def parse_ballot_arrays(voting_files: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if present, the JSON text and array length of its ``votes`` field.

    The status is ``processed`` for an object with a ``votes`` key, ``no_votes_key`` for an object,
    array or string that doesn't contain ``votes``, and ``error`` for any other valid JSON.
    """
    root = F.col("root")
    root_type = F.col("root_type")
    votes = F.col("votes")
    contains_votes = (
        F.when(root_type == "object", votes.isNotNull())
        .when(
            root_type == "array",
            F.array_contains(root.try_cast("array<string>"), "votes").eqNullSafe(True),
        )
        .when(root_type == "string", root.try_cast("string").contains("votes"))
    )
    status = (
        F.when(root_type.isNull(), unreadable_reason())
        .when(votes.isNotNull(), PROCESSED)
        .when(~contains_votes, NO_VOTES_KEY)
        .otherwise(ERROR)
    )
    parsed = with_parsed_root(voting_files).withColumn(
        "votes", F.try_variant_get(root, "$.votes", "variant")
    )
    n_ballots = F.array_size(votes.try_cast("array<struct<>>")).cast("bigint")
    votes_source = field_source(
        F.when(F.col("status") == PROCESSED, F.col("json_text")), "votes"
    )
    classified = parsed.select(
        "file_path", "json_text", status.alias("status"), n_ballots.alias("n_ballots")
    )
    return classified.withColumn("source", votes_source).select(
        "file_path",
        "status",
        unescape_non_ascii(F.col("source")).alias("votes_json"),
        "n_ballots",
    )


def _json_type_name(value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(
            type_map, F.substring_index(F.schema_of_variant(value), "<", 1)
        ),
        F.lit("number"),
    )


def _extract_object_array(path: str) -> Column:
    return F.try_variant_get("root", path, "array<map<string,variant>>")


def profile_raw_fields(roster_files: DataFrame, voting_files: DataFrame) -> DataFrame:
    """Profile the field names and JSON types of members, votings and ballots, with counts and an example file."""
    header = F.array(F.try_variant_get("root", "$", "map<string,variant>"))
    sources = [
        (roster_files, F.create_map(F.lit("member"), _extract_object_array("$"))),
        (
            voting_files,
            F.create_map(
                F.lit("voting"),
                header,
                F.lit("ballot"),
                _extract_object_array("$.votes"),
            ),
        ),
    ]
    members, votings = (
        with_parsed_root(files).select(
            "file_path", F.explode(objects).alias("level", "objects")
        )
        for files, objects in sources
    )
    fields = (
        members.unionByName(votings)
        .select("file_path", "level", F.explode("objects").alias("fields"))
        .select("file_path", "level", F.explode("fields").alias("field_name", "value"))
    )
    per_file = fields.groupBy(
        "level",
        "field_name",
        _json_type_name(F.col("value")).alias("json_type"),
        "file_path",
    )
    return (
        per_file.count()
        .groupBy("level", "field_name", "json_type")
        .agg(
            F.sum("count").alias("n_values"),
            F.count("*").alias("n_files"),
            F.min("file_path").alias("example_path"),
        )
    )
