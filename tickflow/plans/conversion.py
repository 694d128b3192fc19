"""Conversion and validation of frames, envelopes and payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower

from tickflow.operators import envelopes, frames, messages, trades
from tickflow.plans.runs import Run
from tickflow.schemas.avro_schema import envelope_schema
from tickflow.sources.dataset import Dataset
from tickflow.sources.topics import POSITION_COLUMNS, FolderTopic
from tickflow.tables.quarantine import dead_letters_table, rejected_frames_table
from tickflow.workspace import materialize, write_and_reload


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish parsed messages that match the schema to a topic directory and return every message's status."""
    encoded = envelopes.encode_envelopes(Dataset(spark, data_dir).read("envelopes"))
    encoded = materialize(encoded.select("envelope_id", "payload", "received_at"))
    topic = FolderTopic(Run.new(spark, "encode_envelopes").path("topic"))
    topic.publish(
        encoded.filter(isnotnull("payload")).toDF("sequence", "payload", "produced_at")
    )
    return encoded.select(
        "envelope_id",
        isnotnull("payload").alias("accepted"),
        lower(F.hex("payload")).alias("payload_hex"),
    )


def decode_topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into its nested envelope, flagging records that fail to decode."""
    return envelopes.decode_records(
        Dataset(spark, data_dir).read("topic_records")
    ).select(
        *POSITION_COLUMNS,
        isnotnull("envelope").alias("decoded"),
        col("envelope.type").alias("msg_type"),
        col("envelope.data").alias("trades"),
    )


def topic_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's Avro payloads as JSON Lines and return them with their partition and offset."""
    decoded = envelopes.decode_records(Dataset(spark, data_dir).read("topic_records"))
    json_records = materialize(envelopes.envelopes_to_json(decoded))
    json_records.select("json_text").write.text(
        Run.new(spark, "topic_to_json").path("json")
    )
    return json_records


def flatten_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten parsed messages into one row per trade, each with an id and timestamp."""
    return envelopes.flatten_envelopes(Dataset(spark, data_dir).read("envelopes"))


def conforming_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse captured frames into typed envelopes, keeping those that pass the producer's validation."""
    validated = frames.validate_frames(
        Dataset(spark, data_dir).read("feed_frames"), envelope_schema()
    )
    return frames.get_accepted_frames(validated, envelope_schema()).select(
        "frame_id",
        "received_at",
        col("envelope.type").alias("msg_type"),
        col("envelope.data").alias("trades"),
    )


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write frames rejected by the producer to a dead-letter table and return the rejection reasons."""
    validated = frames.validate_frames(
        Dataset(spark, data_dir).read("feed_frames"), envelope_schema()
    )
    table = rejected_frames_table(
        Run.new(spark, "frame_rejects").path("rejected_frames")
    )
    table.insert_new(frames.get_rejected_frames(validated, envelope_schema()))
    return table.read(spark).drop("frame_text", "received_at")


def recover_rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid trades from frames the producer rejects entirely and write them to a directory."""
    recovered = messages.recover_trades(
        Dataset(spark, data_dir).read("feed_frames"), envelope_schema()
    )
    return write_and_reload(
        recovered, Run.new(spark, "recover_rejected_frames").path("trades")
    ).drop("received_at", "conditions")


def coerce_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed trades from frames without validation, using defaults for missing keys."""
    return messages.coerce_trades(
        Dataset(spark, data_dir).read("feed_frames"), envelope_schema()
    )


def message_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each topic record by its encoding and whether the side consumer can process it."""
    return messages.classify_messages(
        messages.read_messages(Dataset(spark, data_dir).read("topic_records"))
    )


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write data the side consumer cannot process to a dead-letter table and return the failure reasons."""
    parsed_messages = messages.read_messages(
        Dataset(spark, data_dir).read("topic_records")
    )
    table = dead_letters_table(
        Run.new(spark, "topic_dead_letters").path("dead_letters")
    )
    table.insert_new(messages.dead_letters(parsed_messages))
    return table.read(spark).drop("payload", "produced_at")


def format_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each complete raw trade to a directory as a log line and return the lines keyed by ``seq``."""
    log_lines = materialize(
        trades.format_log_lines(Dataset(spark, data_dir).read("trade_log"))
    )
    log_lines.select("log_line").write.text(
        Run.new(spark, "format_trades").path("lines")
    )
    return log_lines
