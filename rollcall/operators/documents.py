"""Parse, validate and deduplicate raw files and their entries.

Parsing returns one row per file and never fails. The ``fault`` column holds the file's reject reason,
and each element of ``entries`` (members or ballots) has its own ``fault`` field.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.functions.json_values import (
    bind,
    parse_digits,
    parse_identifier,
    parse_json_value,
    cast_json_field,
    with_parsed_root,
)
from rollcall.functions.paths import ROSTER, VOTING, roster_term
from rollcall.operators.skew import top_k_per_group
from rollcall.schemas import VOTING_KEY

# Reasons for rejecting a file.
HIDDEN_NAME = "hidden_name"
INVALID_JSON = "invalid_json"
WRONG_ROOT = "wrong_root"
BAD_KEY = "bad_key"
SUPERSEDED = "superseded"

# Reasons for rejecting an entry. BAD_OPTION drops only the invalid option, not the whole entry.
BAD_MEMBER_ID = "bad_member_id"
REPEATED_MEMBER = "repeated_member"
BAD_OPTION = "bad_option"

# Columns whose JSON field name is not the column name in camel case.
_RENAMED_FIELDS = {"vote_id": "votingNumber", "majority_vote": "majorityVotes"}


def _get_field(document: Column, column_name: str) -> Column:
    first, *rest = column_name.split("_")
    return document[
        _RENAMED_FIELDS.get(column_name, first + "".join(map(str.capitalize, rest)))
    ]


def _typed_fields(document: Column, schema: StructType) -> list[Column]:
    return [
        cast_json_field(_get_field(document, field.name), field.dataType).alias(
            field.name
        )
        for field in schema
    ]


def unreadable_reason() -> Column:
    """Return the reject reason for a file that produced no JSON value."""
    return F.when(F.isnull("json_text"), HIDDEN_NAME).otherwise(INVALID_JSON)


def _file_reject_reason(expected_root_type: str, key_cols: list[str]) -> Column:
    return (
        F.when(F.col("root_type").isNull(), unreadable_reason())
        .when(F.col("root_type") != expected_root_type, WRONG_ROOT)
        .when(F.exists(F.array(*key_cols), F.isnull), BAD_KEY)
    )


def _parse_entries(
    elements: Column,
    id_field: str,
    extract_fields: Callable[[Column], list[Column]],
    get_reject_reason: Callable[[Column], Column] = lambda entry: F.lit(None),
) -> Column:
    """Cast and validate the elements of an array without a shuffle.

    Sorting by id and position makes duplicates adjacent, so each entry is compared only with the previous one.
    """

    def parse_entry(element: Column, index: Column) -> Column:
        return F.struct(
            parse_identifier(element[id_field]).alias("mp_id"),
            index.alias("entry_index"),
            *extract_fields(element),
        )

    def validate_entries(sorted_entries: Column) -> Column:
        def with_reject_reason(current: Column, index: Column) -> Column:
            reason = (
                F.when(current["mp_id"].isNull(), BAD_MEMBER_ID)
                .when(
                    current["mp_id"] == F.get(sorted_entries, index - 1)["mp_id"],
                    REPEATED_MEMBER,
                )
                .otherwise(get_reject_reason(current))
            )
            return current.withField("fault", reason)

        return F.transform(sorted_entries, with_reject_reason)

    return bind(F.sort_array(F.transform(elements, parse_entry)), validate_entries)


def parse_rosters(files: DataFrame) -> DataFrame:
    """Parse roster files, adding ``term`` from the file name, the members as ``entries``, and the file's ``fault``."""
    parsed = with_parsed_root(files, schemas.ROSTER_DOCUMENT_SCHEMA).withColumn(
        "term", roster_term(F.col("file_path"))
    )
    entries = _parse_entries(
        F.col("root"), "id", lambda member: _typed_fields(member, schemas.MEMBER_FIELDS)
    )
    return parsed.select(
        F.lit(ROSTER).alias("doc_type"),
        *schemas.RAW_FILE_SCHEMA.names,
        _file_reject_reason("array", ["term"]).alias("fault"),
        "term",
        entries.alias("entries"),
    )


def _ballot_content(ballot: Column) -> list[Column]:
    options = F.transform(
        F.map_entries(ballot["listVotes"]),
        lambda field: F.struct(
            parse_digits(field["key"]).alias("option_number"),
            field["value"].alias("vote"),
        ),
    )
    return [
        ballot["club"].alias("club"),
        ballot["vote"].alias("vote"),
        options.alias("options"),
    ]


def _ballot_reject_reason(entry: Column) -> Column:
    return F.when(
        F.exists(entry["options"], lambda option: option["option_number"].isNull()),
        BAD_OPTION,
    )


def parse_votings(files: DataFrame) -> DataFrame:
    """Parse voting files, adding the key and header from the JSON, the ballots as ``entries``, and the file's ``fault``.

    ``entries`` is null unless the document's ``votes`` is an array.
    """
    root = F.col("root")
    key_exprs = {name: parse_identifier(_get_field(root, name)) for name in VOTING_KEY}
    parsed = with_parsed_root(files, schemas.VOTING_DOCUMENT_SCHEMA).withColumns(
        key_exprs
    )
    return parsed.select(
        F.lit(VOTING).alias("doc_type"),
        *schemas.RAW_FILE_SCHEMA.names,
        _file_reject_reason("object", VOTING_KEY).alias("fault"),
        *VOTING_KEY,
        *_typed_fields(root, schemas.HEADER_FIELDS),
        _parse_entries(
            root["votes"], "MP", _ballot_content, _ballot_reject_reason
        ).alias("entries"),
    )


def parse_voting_keys(files: DataFrame) -> DataFrame:
    """Parse the subset of :func:`parse_votings` needed to count ballots: keys, member ids and their reject reasons."""
    root = F.col("root")
    key_exprs = {name: parse_identifier(_get_field(root, name)) for name in VOTING_KEY}
    parsed = with_parsed_root(files, schemas.VOTING_DOCUMENT_KEYS_SCHEMA).withColumns(
        key_exprs
    )
    return parsed.select(
        *schemas.RAW_FILE_SCHEMA.names,
        _file_reject_reason("object", VOTING_KEY).alias("fault"),
        *VOTING_KEY,
        _parse_entries(root["votes"], "MP", lambda ballot: []).alias("entries"),
    )


def file_version() -> Column:
    """Return the sort key for versions of the same document. The greatest value identifies the latest version."""
    return F.struct("landed_at", "file_path")


def _document_key(parsed: DataFrame) -> list[str]:
    return [name for name in VOTING_KEY if name in parsed.columns]


def filter_valid_files(parsed: DataFrame) -> DataFrame:
    """Return the parsed files that passed validation, including older versions."""
    return parsed.filter(F.col("fault").isNull())


def get_latest_valid_files(parsed: DataFrame) -> DataFrame:
    """Return the latest valid file for each roster or voting."""
    latest_first = [F.desc("landed_at"), F.desc("file_path")]
    latest = top_k_per_group(
        filter_valid_files(parsed), _document_key(parsed), latest_first
    )
    return latest.drop("position", "fault", "json_text")


def explode_valid_entries(files: DataFrame, *file_cols: str) -> DataFrame:
    """Return one row per valid entry, with the ``file_cols`` of its source file."""
    valid_entries = F.filter(
        "entries",
        lambda entry: entry["fault"].isNull() | (entry["fault"] == BAD_OPTION),
    )
    return files.select(*file_cols, F.inline(valid_entries)).drop(
        "entry_index", "fault"
    )


def _rejected_entries() -> Column:
    """Return a file's rejected entries with their raw JSON. Only files with rejected entries are reparsed."""
    array_path = F.when(F.col("doc_type") == ROSTER, "$").otherwise("$.votes")
    elements = F.try_variant_get(
        parse_json_value(F.col("json_text"))["root"], array_path, "array<variant>"
    )

    def build_reject_records(raw_entries: Column) -> Column:
        return F.transform(
            "faulty",
            lambda entry: F.struct(
                entry["entry_index"].alias("entry_index"),
                entry["fault"].alias("reason"),
                F.to_json(F.get(raw_entries, entry["entry_index"])).alias("raw_text"),
            ),
        )

    return F.when(F.size("faulty") > 0, bind(elements, build_reject_records))


def find_superseded_paths(parsed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each valid file that is not in ``accepted``."""
    return (
        filter_valid_files(parsed)
        .select("file_path")
        .join(accepted.select("file_path"), "file_path", "left_anti")
    )


def build_rejects(parsed: DataFrame, superseded: DataFrame) -> DataFrame:
    """Build a reject record for each invalid or ``superseded`` file and each invalid entry in the remaining files.

    ``entry_index`` is zero-based, and null for file-level rejects.
    """
    with_reasons = parsed.join(
        superseded.withColumn("lost", F.lit(SUPERSEDED)), "file_path", "left"
    ).select(
        "doc_type",
        "file_path",
        "json_text",
        F.coalesce("fault", "lost").alias("reason"),
        F.filter("entries", lambda entry: entry["fault"].isNotNull()).alias("faulty"),
    )
    file_reject = F.struct(
        F.lit(None).cast("int").alias("entry_index"),
        "reason",
        F.col("json_text").alias("raw_text"),
    )
    rejects = F.when(F.col("reason").isNotNull(), F.array(file_reject)).otherwise(
        _rejected_entries()
    )
    return with_reasons.select("doc_type", "file_path", F.inline(rejects))
