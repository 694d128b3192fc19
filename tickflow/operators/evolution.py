"""Schema evolution for topics whose payloads were written with different message schema versions.

A payload declares its version in a header: a zero magic byte and a four-byte big-endian integer.
Payloads without a header default to the first version. Each is decoded with its writer schema and
then upgraded to the latest using Avro schema resolution: fields match by name or alias, numeric
types may be promoted, added fields take their defaults and removed fields are dropped.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    parse_json,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tickflow.functions.avro_decoding import decode_avro_by_version
from tickflow.schemas.avro_schema import (
    AvroSchema,
    kind,
    to_spark_type,
    get_non_null_type,
)
from tickflow.schemas.registry import SchemaRegistry
from tickflow.settings import SettingError
from tickflow.sources.topics import POSITION_COLUMNS

_HEADER_BYTES = 5
_TYPE_PROMOTION_ORDER = ("int", "long", "float", "double")


def version_header(version: int) -> bytes:
    """Return the payload header for a schema version."""
    return b"\x00" + version.to_bytes(_HEADER_BYTES - 1, "big")


def decode_versions(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Deduplicate records and add ``schema_version`` and an ``envelope`` in the latest schema.

    The envelope is null if the payload cannot be decoded. A version that is incompatible with the
    latest schema raises ``SettingError`` before any data is read.
    """
    header = substring("payload", 1, _HEADER_BYTES)
    header_version = coalesce(
        *(when(header == version_header(v), v) for v in registry.schemas)
    )
    body = when(header_version.isNull(), col("payload")).otherwise(
        substr("payload", lit(_HEADER_BYTES + 1))
    )
    version = coalesce(header_version, lit(registry.first_version))
    upgraded = (
        _resolve(col("as_written")[str(writer_version)], writer_schema, registry.latest)
        for writer_version, writer_schema in registry.schemas.items()
    )
    decoded_by_version = decode_avro_by_version(body, version, registry.schemas)
    decoded = records.dropDuplicates(list(POSITION_COLUMNS)).withColumn(
        "as_written", decoded_by_version
    )
    return decoded.select(
        *records.columns,
        version.alias("schema_version"),
        coalesce(*upgraded).alias("envelope"),
    )


def _resolve(value: Column, writer: AvroSchema, reader: AvroSchema) -> Column:
    """Convert a value from the writer schema to the reader schema."""
    match kind(writer), kind(reader):
        case "union", "union":
            return _resolve(value, get_non_null_type(writer), get_non_null_type(reader))
        case _, "union":
            return _resolve(value, writer, get_non_null_type(reader))
        case "array", "array":
            return transform(
                value, lambda item: _resolve(item, writer["items"], reader["items"])
            )
        case "record", "record":
            fields = (
                _resolve_field(value, writer, field).alias(field["name"])
                for field in reader["fields"]
            )
            return when(value.isNotNull(), struct(*fields))
        case old, new if old == new:
            return value
        case old, new if (
            old in _TYPE_PROMOTION_ORDER
            and new in _TYPE_PROMOTION_ORDER[_TYPE_PROMOTION_ORDER.index(old) :]
        ):
            return value.cast(to_spark_type(reader))
        case old, new:
            raise SettingError(f"a value written as {old} cannot be read as {new}")


def _resolve_field(record: Column, writer: dict, reader_field: dict) -> Column:
    writer_types = {field["name"]: field["type"] for field in writer["fields"]}
    for name in (reader_field["name"], *reader_field.get("aliases", ())):
        if name in writer_types:
            return _resolve(record[name], writer_types[name], reader_field["type"])
    if "default" not in reader_field:
        raise SettingError(f"the added field {reader_field['name']} needs a default")
    return parse_json(lit(json.dumps(reader_field["default"]))).cast(
        to_spark_type(reader_field["type"])
    )
