"""Strict JSON parsing on top of Spark's variant type. Malformed input returns null instead of raising."""

import json
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rollcall.schemas import BIGINT, BOOLEAN, VARIANT
from rollcall.session import allow_duplicate_json_keys

# Limit nesting because the parsers are recursive. Strings and numbers are bounded only by the 128 MB variant limit.
MAX_DEPTH = 2000
_JSON_PARSER_OPTIONS = {
    "maxNestingDepth": str(MAX_DEPTH + 1),
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# JSON type by first character; any other character starts a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Matches an escaped surrogate pair, any other escape sequence, or the text between escapes.
_STRING_SEGMENT_PATTERN = r"(?is)\\ud[89ab]..\\ud[c-f]..|\\u....|\\.|[^\\]+"
_ESCAPED_NON_ASCII = r"(?i)^\\u(....\\u....|(?!00[0-7]|d[89a-f])....)\z"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def parse_json_value(text: Column, schema: DataType = VARIANT) -> Column:
    """Parse ``text`` with ``schema`` into a struct's ``root`` field; null unless it is exactly one JSON value.

    Fields that don't match the schema are null. Spark's parser ignores trailing content, so the text
    is wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    The parser also rejects very long strings and deep nesting, so failures are retried with higher limits.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    fallback = F.to_variant_object(
        F.from_json(wrapped, "array<variant>", _JSON_PARSER_OPTIONS)
    )

    def extract_root(array: Column) -> Column:
        root = F.try_variant_get(array, "$[0]", schema.simpleString())
        return F.when(
            F.try_variant_get(array, "$[1]", "bigint") == sentinel,
            F.struct(root.alias("root")),
        )

    return bind(F.coalesce(F.try_parse_json(wrapped), fallback), extract_root)


def _extract_raw_field(text: str, field_name: str) -> str | None:
    # Decoded values are discarded, so skip numeric conversion.
    decoder = json.JSONDecoder(parse_int=len, parse_float=len)
    separators = re.compile(r"[\s:,]*")
    raw_value, end = None, text.index("{") + 1
    while text[start := separators.match(text, end).end()] != "}":
        key, end = decoder.raw_decode(text, start)
        start = separators.match(text, end).end()
        _, end = decoder.raw_decode(text, start)
        raw_value = text[start:end] if key == field_name else raw_value
    return raw_value


def field_source(text: Column, field_name: str) -> Column:
    """Extract a field's raw JSON text from a valid JSON object, removing only whitespace between tokens.

    Re-serializing a parsed value would round long numbers and replace lone surrogates.
    """

    @F.arrow_udf("string")
    def extract_raw_values(texts: pa.Array) -> pa.Array:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * MAX_DEPTH))
        return pa.array(
            [
                text and _extract_raw_field(text, field_name)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return F.regexp_replace(
        extract_raw_values(text), r'\s*+("(?:[^"\\]++|\\.)*+"[^\s"]*+)|\s++', "$1"
    )


def json_type(text: Column) -> Column:
    """Return the top-level type of valid JSON text: object, array, string, number, boolean or null."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(type_map, F.regexp_extract(text, r"\S", 0)), F.lit("number")
    )


def with_parsed_root(files: DataFrame, schema: DataType = VARIANT) -> DataFrame:
    """Parse ``json_text`` and add ``root`` and ``root_type`` columns. ``root_type`` is null for invalid JSON."""
    allow_duplicate_json_keys(files.sparkSession)
    # The generator blocks predicate pushdown, which would re-parse the text for each downstream filter.
    parsed = files.withColumn(
        "parsed", F.explode(F.array(parse_json_value(F.col("json_text"), schema)))
    )
    root_type = F.when(F.col("parsed").isNotNull(), json_type(F.col("json_text")))
    return parsed.withColumns(
        {"root": F.col("parsed.root"), "root_type": root_type}
    ).drop("parsed")


def cast_json_field(value: Column, data_type: DataType) -> Column:
    """Cast a field to BIGINT or BOOLEAN, or null on a JSON type mismatch. Other target types pass through."""
    if data_type not in (BIGINT, BOOLEAN):
        return value
    return F.when(
        F.schema_of_variant(value) == data_type.simpleString().upper(),
        value.try_cast(data_type),
    )


def parse_digits(text: Column) -> Column:
    """Parse a digit-only string as a bigint, returning null for any other input."""
    return F.when(text.rlike(r"^\d+\z"), text.try_cast("bigint"))


def parse_identifier(value: Column) -> Column:
    """Parse a key field, which the source encodes as either a JSON integer or a string of digits."""
    value_type = F.schema_of_variant(value)
    parsed_string = parse_digits(value.try_cast("string"))
    return F.when(value_type == "BIGINT", value.try_cast("bigint")).when(
        value_type == "STRING", parsed_string
    )


def unescape_non_ascii(text: Column) -> Column:
    """Unescape non-ASCII characters in valid JSON text, leaving everything else unchanged."""

    def unescape(segment: Column) -> Column:
        character = F.decode(F.unhex(F.replace(segment, F.lit("\\u"))), "UTF-16BE")
        return F.when(segment.rlike(_ESCAPED_NON_ASCII), character).otherwise(segment)

    unescaped = F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(_STRING_SEGMENT_PATTERN), 0), unescape
        ),
        "",
    )
    return F.when(text.contains("\\u"), unescaped).otherwise(text)
