"""Load Avro schemas and map them to Spark types.

Messages support records, arrays, primitives and unions of one such type with null.
"""

import json
from functools import cache
from importlib import resources
from pathlib import Path

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickflow.settings import SettingError

AvroSchema = str | list | dict

_PRIMITIVES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
}


@cache
def envelope_schema() -> dict:
    """Return the bundled schema of a feed message: ``{data: [{c, p, s, t, v}], type}``."""
    return parse_schema(
        resources.files(__package__).joinpath("envelope.avsc").read_text("utf-8")
    )


def load_schema(path: str | None) -> dict:
    """Load a message schema from an ``.avsc`` file, or the bundled schema if no path is given."""
    if path is None:
        return envelope_schema()
    try:
        return parse_schema(Path(path).read_text("utf-8"))
    except OSError as error:
        raise SettingError(f"cannot read the message schema: {error}") from error


def parse_schema(text: str) -> dict:
    """Parse a message schema from JSON, rejecting unsupported types and non-record schemas."""
    try:
        schema = json.loads(text)
        is_record = isinstance(to_spark_type(schema), StructType)
    except (json.JSONDecodeError, KeyError, TypeError) as error:
        raise SettingError(f"not an Avro schema: {error}") from error
    if not is_record:
        raise SettingError("a message schema must be a record")
    return schema


def kind(schema: AvroSchema) -> str:
    """Return the top-level type name: ``union``, ``record``, ``array`` or a primitive."""
    if isinstance(schema, list):
        return "union"
    return schema if isinstance(schema, str) else schema["type"]


def get_non_null_type(union: list) -> AvroSchema:
    """Return the non-null branch of a nullable union."""
    branches = [branch for branch in union if kind(branch) != "null"]
    if len(union) != 2 or len(branches) != 1:
        raise SettingError(
            f"only unions of one type with null are supported, not {union}"
        )
    return branches[0]


def to_spark_type(schema: AvroSchema) -> DataType:
    """Convert an Avro type to the corresponding Spark type."""
    match kind(schema):
        case "union":
            return to_spark_type(get_non_null_type(schema))
        case "array":
            return ArrayType(to_spark_type(schema["items"]))
        case "record":
            fields = schema["fields"]
            return StructType(
                [StructField(f["name"], to_spark_type(f["type"])) for f in fields]
            )
        case name if name in _PRIMITIVES:
            return _PRIMITIVES[name]
        case name:
            raise SettingError(f"Avro type {name!r} is not supported in messages")


def get_trade_schema(envelope: dict) -> dict:
    """Return the element schema of an envelope's ``data`` array."""
    for field in envelope["fields"]:
        if field["name"] == "data" and kind(field["type"]) == "array":
            return field["type"]["items"]
    raise SettingError("a message schema needs an array field named data")
