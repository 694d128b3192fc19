"""Strict validation and lenient type coercion of untrusted JSON in ``VARIANT`` columns.

A variant preserves distinctions that ``from_json`` loses: a missing key is SQL null, a JSON null
is a value, and ``"1.5"`` is not ``1.5``.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    create_map,
    forall,
    is_variant_null,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickflow.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    null_as_false,
    evaluate_once,
)
from tickflow.schemas.avro_schema import AvroSchema, kind, get_non_null_type

# Numeric string formats accepted by the lenient conversions.
_DOUBLE_PATTERN = (
    r"(?i)\A\s*+([+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|infinity|inf))\s*+\z"
)
_NAN_PATTERN = r"(?i)\A\s*+[+-]?nan\s*+\z"
_INTEGER_PATTERN = r"\A\s*+([+-]?\d++)\s*+\z"

# The canonical JSON form of each Avro primitive: no escapes, and no numbers near the type's limits.
_CANONICAL_NUMBER_PATTERN = (
    r"(?:0|-?[1-9]\d{0,17}+|-0(?=\.))(?:\.\d{1,30}+)?+(?:e[+-]?\d{1,2}+)?+"
)
_CANONICAL_VALUE_PATTERNS = {
    "null": "null",
    "boolean": "(?:true|false)",
    "int": r"(?:0|-?[1-9]\d{0,8}+)",
    "long": r"(?:0|-?[1-9]\d{0,17}+)",
    "float": _CANONICAL_NUMBER_PATTERN,
    "double": _CANONICAL_NUMBER_PATTERN,
    "string": r'"[^"\\\x00-\x1f]*+"',
}


def with_parsed_json(df: DataFrame, output_col: str, text: ColumnOrName) -> DataFrame:
    """Add a column with ``text`` parsed as a variant; null unless it is exactly one JSON value.

    As a side effect, this allows duplicate keys for the whole session. The last value of a key is kept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores anything after the first value. In ``[text, sentinel]`` the sentinel
    # is the second element only if the text is one complete value, since no text contains its own hash.
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["),
        _preserve_negative_zero(text),
        lit(","),
        sentinel.cast("string"),
        lit("]"),
    )
    is_single_value = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    parsed_df = df.withColumn(output_col, evaluate_once(try_parse_json(wrapped)))
    return parsed_df.withColumn(
        output_col,
        evaluate_once(
            when(is_single_value, try_variant_get(output_col, "$[0]", "variant"))
        ),
    )


def _preserve_negative_zero(text: ColumnOrName) -> Column:
    """Append an exponent to ``-0.0`` in trade fields; parsed as a decimal it would lose its sign."""
    text = as_column(text)
    with_exponent = regexp_replace(text, r'("[psv]"\s*:\s*-0\.0+)(?=[\s,}])', "$1e0")
    return when(text.contains("-0.0"), with_exponent).otherwise(text)


def get_field(value: ColumnOrName, key: str) -> Column:
    """Return the value for ``key``; SQL null if the key is missing or ``value`` is not an object."""
    return try_variant_get(value, f"$.{key}", "variant")


def object_to_map(value: ColumnOrName) -> Column:
    """Return an object as a map of variants; null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def items(value: ColumnOrName) -> Column:
    """Return an array as an array of variants; null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: ColumnOrName) -> Column:
    """True for a JSON object, false for anything else."""
    return as_column(value).try_cast(StructType()).isNotNull()


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a value: null, boolean, number, string, array or object."""
    type_names = {
        "VOI": "null",
        "BOO": "boolean",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "STR": "string",
        "ARR": "array",
        "OBJ": "object",
    }
    type_by_prefix = create_map(
        *(lit(text) for pair in type_names.items() for text in pair)
    )
    return type_by_prefix[schema_of_variant(value).substr(1, 3)]


def avro_to_json_type(schema: AvroSchema) -> str:
    """Return the JSON type for the non-null values of an Avro type."""
    type_name = kind(get_non_null_type(schema) if kind(schema) == "union" else schema)
    return {
        "record": "object",
        "array": "array",
        "string": "string",
        "boolean": "boolean",
    }.get(type_name, "number")


def matches_schema(value: Column, schema: AvroSchema) -> Column:
    """True if the value matches the Avro schema without type coercion; never null.

    A missing key is valid for a nullable field, and keys outside the schema are ignored.
    """
    match kind(schema):
        case "null":
            return value.isNull() | is_variant_null(value)
        case "union":
            return any_of(matches_schema(value, branch) for branch in schema)
        case "array":
            return null_as_false(
                forall(items(value), lambda item: matches_schema(item, schema["items"]))
            )
        case "record":
            field_checks = (
                matches_schema(get_field(value, f["name"]), f["type"])
                for f in schema["fields"]
            )
            return all_of([is_object(value), *field_checks])
        case "int":
            return matches_schema(value, "long") & value.try_cast("int").isNotNull()
        case "long":
            return schema_of_variant(value).eqNullSafe("BIGINT")
        case "float" | "double":
            return json_type(value).eqNullSafe("number")
        case type_name:
            return schema_of_variant(value).eqNullSafe(type_name.upper())


def is_canonical_json(text: ColumnOrName, schema: AvroSchema) -> Column:
    """True for compact JSON that has exactly the schema's keys, in schema order, with canonical values.

    Such text is guaranteed to match the schema, and ``from_json`` parses it correctly. Nearly all
    feed messages have this form, and this check costs a tenth as much as inspecting a variant.
    """
    return null_as_false(
        as_column(text).rlike(rf"\A{_build_canonical_pattern(schema)}\z")
    )


def _build_canonical_pattern(schema: AvroSchema) -> str:
    match kind(schema):
        case "union":
            return f"(?>{'|'.join(map(_build_canonical_pattern, schema))})"
        case "array":
            return rf"\[(?:{_build_canonical_pattern(schema['items'])}(?>,(?!\])|(?=\])))*+\]"
        case "record":
            fields = (
                f'"{re.escape(f["name"])}":{_build_canonical_pattern(f["type"])}'
                for f in schema["fields"]
            )
            return r"\{" + ",".join(fields) + r"\}"
        case type_name:
            return _CANONICAL_VALUE_PATTERNS[type_name]


def to_double(value: Column) -> Column:
    """Convert a number, a boolean or a numeric string to a double; null for anything else."""
    text = value.try_cast("string")
    parsed = when(text.rlike(_NAN_PATTERN), float("nan")).otherwise(
        regexp_extract(text, _DOUBLE_PATTERN, 1).try_cast("double")
    )
    return when(matches_schema(value, "string"), parsed).otherwise(
        value.try_cast("double")
    )


def to_integer(value: Column) -> Column:
    """Convert a number (truncated toward zero), a boolean or a string of digits to a 64-bit integer."""
    variant_type = schema_of_variant(value)
    digits = regexp_extract(value.try_cast("string"), _INTEGER_PATTERN, 1)
    # The cast clamps the double 2**63 to the maximum bigint, 2**63 - 1, instead of overflowing.
    overflows = (value.try_cast("double") == 2.0**63) & (variant_type == "DOUBLE")
    return when(variant_type == "STRING", digits.try_cast("bigint")).when(
        ~overflows, value.try_cast("bigint")
    )


def to_text(value: Column) -> Column:
    """Return a string unchanged, null as null and any other value as compact JSON."""
    json_text = to_json(value)
    # A variant serializes 7.0 as 7.
    needs_decimal_point = (
        ~matches_schema(value, "long") & json_text.try_cast("bigint").isNotNull()
    )
    return (
        when(matches_schema(value, ["string", "null"]), value.try_cast("string"))
        .when(needs_decimal_point, concat(json_text, lit(".0")))
        .otherwise(json_text)
    )


def to_codes(value: Column) -> Column:
    """Convert an array of only strings and nulls to ``array<string>``; null for any other value."""
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(is_string_array, value.try_cast("array<string>"))
