"""Conversions between topic payloads, nested envelopes and flattened trade rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    current_timestamp,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tickflow.functions.avro_decoding import decode_avro
from tickflow.functions.avro_encoding import encode_avro
from tickflow.functions.columns import null_as_false
from tickflow.functions.ids import deterministic_uuid
from tickflow.functions.times import from_epoch_ms, is_valid_epoch_ms
from tickflow.schemas.avro_schema import envelope_schema
from tickflow.sources.topics import POSITION_COLUMNS

# Maps wire-format trade fields to column names.
TRADE_FIELDS = {
    "s": "symbol",
    "p": "price",
    "v": "volume",
    "t": "trade_ms",
    "c": "conditions",
}
# Sentinel ``pos`` for a dead letter that applies to a whole record rather than a single trade.
WHOLE_RECORD = -1


def decode_records(records: DataFrame, schema: dict | None = None) -> DataFrame:
    """Keep each topic record once and add its ``envelope``; null if the payload does not decode.

    The shuffle that drops the copies also spreads the decoding over the cluster, however few
    partitions or files the topic has.
    """
    return with_envelope(records.dropDuplicates(list(POSITION_COLUMNS)), schema)


def with_envelope(records: DataFrame, schema: dict | None = None) -> DataFrame:
    """Add the decoded ``envelope`` to each record without deduplicating."""
    return records.withColumn(
        "envelope", decode_avro("payload", schema or envelope_schema())
    )


def encode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Deduplicate parsed messages and add the Avro ``payload``; null if the message violates the schema."""
    message = struct(col("trades").alias("data"), col("msg_type").alias("type"))
    payload = encode_avro(message, envelope_schema())
    return envelopes.dropDuplicates(["envelope_id"]).withColumn("payload", payload)


def envelopes_to_json(decoded: DataFrame) -> DataFrame:
    """Serialize each decoded envelope as single-line JSON, including null fields."""
    return decoded.filter(isnotnull("envelope")).select(
        *POSITION_COLUMNS,
        col("envelope.type").alias("msg_type"),
        size("envelope.data").alias("trade_count"),
        to_json("envelope", {"ignoreNullFields": "false"}).alias("json_text"),
    )


def explode_trades(messages: DataFrame, array_col: str, *keep_cols: str) -> DataFrame:
    """Explode ``array_col`` into one row per non-null trade, with its ``pos`` and renamed fields."""
    exploded = messages.select(*keep_cols, posexplode(array_col).alias("pos", "trade"))
    trades = exploded.filter(isnotnull("trade")).select(*keep_cols, "pos", "trade.*")
    return trades.withColumnsRenamed(TRADE_FIELDS)


def extract_topic_trades(decoded: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract trades from decoded records, keeping each record's topic, partition, offset and timestamp."""
    return explode_trades(
        decoded, "envelope.data", "topic", *POSITION_COLUMNS, "produced_at", *keep_cols
    )


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """Flatten parsed messages into trades with UUIDs and timestamps, without filtering out invalid trades."""
    trades = explode_trades(
        envelopes.dropDuplicates(["envelope_id"]), "trades", "envelope_id"
    )
    return trades.select(
        "envelope_id",
        "pos",
        deterministic_uuid("envelope", "envelope_id", "pos").alias("uuid"),
        "symbol",
        col("conditions").alias("trade_conditions"),
        "price",
        "volume",
        from_epoch_ms("trade_ms").alias("trade_timestamp"),
        current_timestamp().alias("ingest_timestamp"),
    )


def extract_dead_letters(decoded: DataFrame) -> DataFrame:
    """Return a dead letter for each undecodable payload and each trade with an invalid timestamp."""

    def check_timestamp(trade: Column, pos: Column) -> Column:
        return when(
            ~null_as_false(is_valid_epoch_ms(trade.t)),
            fault("bad_value", "t").withField("pos", pos),
        )

    decode_error = array(fault("undecodable").withField("pos", lit(WHOLE_RECORD)))
    return to_dead_letters(
        decoded,
        coalesce(
            array_compact(transform("envelope.data", check_timestamp)), decode_error
        ),
    )


def fault(reason: Column | str, field_name: str | None = None) -> Column:
    """Build an error struct with the reason a record or trade was rejected and the offending field."""
    return struct(
        lit(reason).alias("reason"), lit(field_name).cast("string").alias("field_name")
    )


def to_dead_letters(records: DataFrame, errors: Column) -> DataFrame:
    """Explode each record's ``errors`` into dead-letter rows. Each error struct must include ``pos``.

    A payload may contain thousands of invalid trades, so its bytes are stored only on the first row.
    """
    dead_letters = transform(
        errors,
        lambda error, i: error.withField("payload", when(i == 0, col("payload"))),
    )
    exploded = records.select(*POSITION_COLUMNS, "produced_at", inline(dead_letters))
    return exploded.select(
        *POSITION_COLUMNS, "pos", "reason", "field_name", "payload", "produced_at"
    )
