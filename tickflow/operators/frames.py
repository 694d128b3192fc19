"""Strict producer-side validation: frames are accepted or rejected whole, without type coercion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_size,
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from tickflow.functions.avro_encoding import encode_avro
from tickflow.functions.columns import ColumnOrName, as_column, evaluate_once
from tickflow.functions.json_values import (
    matches_schema,
    is_canonical_json,
    items,
    get_field,
    with_parsed_json,
)
from tickflow.schemas.avro_schema import to_spark_type, get_trade_schema

_REJECT_COLUMNS = ("frame_id", "received_at", "frame_text", "reason")


def parse_texts(df: DataFrame, text: ColumnOrName, schema: dict) -> DataFrame:
    """Parse JSON text, skipping values that are already canonical JSON for the schema.

    Adds ``plain_text`` for canonical JSON and the variant column ``document`` for all other JSON.
    Both are null if the text is not valid JSON.
    """
    classified = df.withColumn(
        "plain_text",
        evaluate_once(when(is_canonical_json(text, schema), as_column(text))),
    )
    return with_parsed_json(
        classified, "document", when(isnull("plain_text"), as_column(text))
    )


def parse_frames(frames: DataFrame, schema: dict) -> DataFrame:
    """Deduplicate frames by ``frame_id`` and parse them with :func:`parse_texts`."""
    return parse_texts(frames.dropDuplicates(["frame_id"]), "frame_text", schema)


def plain_envelope(schema: dict) -> Column:
    """Parse ``plain_text`` into a typed envelope."""
    return from_json("plain_text", to_spark_type(schema))


def data_elements() -> Column:
    """Return the ``data`` elements of a parsed ``document``, or null if ``data`` is not an array."""
    return items(get_field("document", "data"))


def validate_frames(frames: DataFrame, schema: dict) -> DataFrame:
    """Parse frames and add a rejection ``reason``, which is null for valid frames.

    Only rejected frames keep their ``frame_text``.
    """
    document = col("document")
    has_missing_field = (
        get_field(document, "data").isNull() | get_field(document, "type").isNull()
    )
    reason = (
        when(isnotnull("plain_text"), None)
        .when(document.isNull(), "malformed_json")
        .when(has_missing_field, "missing_field")
        .when(~matches_schema(document, schema), "schema_mismatch")
    )
    validated = parse_frames(frames, schema).withColumn("reason", evaluate_once(reason))
    return validated.withColumn(
        "frame_text", when(isnotnull("reason"), col("frame_text"))
    )


def get_accepted_frames(validated: DataFrame, schema: dict) -> DataFrame:
    """Return valid frames with a typed ``envelope``, dropping fields that are not in the schema."""
    envelope = coalesce(
        plain_envelope(schema), col("document").cast(to_spark_type(schema))
    )
    accepted = validated.filter(isnull("reason"))
    return accepted.select(
        "frame_id", "received_at", evaluate_once(envelope).alias("envelope")
    )


def get_rejected_frames(validated: DataFrame, schema: dict) -> DataFrame:
    """Return rejected frames with their text, reason, invalid trade count and first invalid position."""
    trade_schema = get_trade_schema(schema)
    positions = transform(
        data_elements(),
        lambda element, pos: when(~matches_schema(element, trade_schema), pos),
    )
    rejected = validated.filter(isnotnull("reason"))
    return rejected.withColumn("bad", array_compact(positions)).select(
        *_REJECT_COLUMNS,
        coalesce(array_size("bad"), lit(0)).alias("bad_trades"),
        array_min("bad").alias("first_bad_pos"),
    )


def to_messages(accepted: DataFrame, schema: dict) -> DataFrame:
    """Encode accepted frames as Avro messages for publishing to a topic."""
    return accepted.select(
        col("frame_id").alias("sequence"),
        encode_avro("envelope", schema).alias("payload"),
        col("received_at").alias("produced_at"),
    )
