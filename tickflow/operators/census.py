"""Profiling of the feed's JSON keys and value types, to detect schema drift before it causes failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    lit,
    map_entries,
    regexp_count,
    struct,
    transform,
)

from tickflow.functions.columns import any_of, evaluate_once
from tickflow.functions.json_values import json_type, avro_to_json_type, object_to_map
from tickflow.functions.times import utc_date
from tickflow.operators.frames import data_elements, parse_frames
from tickflow.schemas.avro_schema import envelope_schema, kind, get_trade_schema


def profile_fields(frames: DataFrame) -> DataFrame:
    """Count keys and value types per day in messages and their trades, flagging keys not in the schema.

    Frames are pre-aggregated by structure, since a day has many frames but few distinct structures.
    Plain frames are grouped by their ``counts`` of schema keys; the rest list their keys in ``others``.
    """
    schemas = {
        "message": envelope_schema(),
        "trade": get_trade_schema(envelope_schema()),
    }
    key_counts = {
        (level, *field): count
        for level in schemas
        for field, count in _count_plain_keys(schemas[level]).items()
    }
    other_fields = concat(
        _extract_fields("message", array("document")),
        _extract_fields("trade", data_elements()),
    )
    structures = (
        parse_frames(frames, envelope_schema())
        .withColumn("counts", evaluate_once(array(*key_counts.values())))
        .groupBy(
            utc_date("received_at").alias("received_date"),
            "counts",
            other_fields.alias("others"),
        )
        .agg(F.count("*").alias("frames"), F.min("frame_id").alias("frame_id"))
    )
    field_counts = concat(
        array(
            *(
                _field_count_struct(_field_struct(*field), col("counts")[i], 1)
                for i, field in enumerate(key_counts)
            )
        ),
        transform("others", lambda field: _field_count_struct(field, 1, 0)),
        transform(
            array_distinct("others"), lambda field: _field_count_struct(field, None, 1)
        ),
    )
    profile = (
        structures.select("*", inline(field_counts))
        .filter(~col("per_frame").eqNullSafe(0))
        .groupBy("received_date", "field.place", "field.field_name", "field.json_type")
        .agg(
            F.sum(col("per_frame") * col("frames")).alias("occurrences"),
            F.sum(col("counts_frame") * col("frames")).alias("frame_count"),
            F.min("frame_id").alias("first_frame_id"),
        )
    )
    in_schema = any_of(
        (col("place") == level)
        & col("field_name").isin([field["name"] for field in schema["fields"]])
        for level, schema in schemas.items()
    )
    return profile.withColumn("in_schema", in_schema)


def _field_struct(level: str, name: Column | str, type_name: Column | str) -> Column:
    return struct(
        lit(level).alias("place"),
        lit(name).alias("field_name"),
        lit(type_name).alias("json_type"),
    )


def _field_count_struct(
    field: Column, occurrences: Column | int | None, frame_increment: int
) -> Column:
    """Build a struct with a field's per-frame contribution to its occurrence count, frame count, or both."""
    count_cols = lit(occurrences).alias("per_frame"), lit(frame_increment).alias(
        "counts_frame"
    )
    return struct(field.alias("field"), *count_cols)


def _count_plain_keys(schema: dict) -> dict[tuple[str, str], Column]:
    """Count a record schema's keys by JSON type in ``plain_text``, where any quoted name before a colon is a key."""

    def count_matches(pattern: str) -> Column:
        return coalesce(regexp_count("plain_text", lit(pattern)), lit(0))

    counts = {}
    object_count = count_matches(f'"{schema["fields"][0]["name"]}":')
    for field in schema["fields"]:
        name, null_count = field["name"], lit(0)
        if kind(field["type"]) == "union":
            counts[name, "null"] = null_count = count_matches(f'"{name}":null')
        counts[name, avro_to_json_type(field["type"])] = object_count - null_count
    return counts


def _extract_fields(level: str, values: Column) -> Column:
    """Extract the keys and JSON value types of all objects in an array of variants."""

    def get_object_fields(value: Column) -> Column:
        return transform(
            map_entries(object_to_map(value)),
            lambda e: _field_struct(level, e.key, json_type(e.value)),
        )

    return coalesce(
        flatten(array_compact(transform(values, get_object_fields))), array()
    )
