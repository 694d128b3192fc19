"""Readers for datasets: directories with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    "feed_frames": "frame_id bigint, connection_id bigint, received_at timestamp, frame_text string",
    "topic_records": """
        partition_id bigint, msg_offset bigint, topic string, msg_key binary, payload binary,
        produced_at timestamp
    """,
    "envelopes": """
        envelope_id bigint, received_at timestamp, msg_type string,
        trades array<struct<c: array<string>, p: double, s: string, t: bigint, v: double>>
    """,
    "trade_log": """
        seq bigint, symbol string, price double, volume double, trade_ms bigint,
        conditions array<string>, received_at timestamp
    """,
    "stored_trades": """
        uuid string, symbol string, trade_conditions string, price double, volume double,
        trade_timestamp timestamp, ingest_timestamp timestamp
    """,
    "trade_lookups": """
        lookup_id bigint, kind string, uuid string, symbol string, from_time timestamp,
        to_time timestamp
    """,
    "consumer_log": """
        log_id bigint, group_name string, partition_id bigint, msg_offset bigint,
        processed_at timestamp, duration_s double, did_commit boolean
    """,
    "api_requests": "request_id bigint, client_id bigint, endpoint string, requested_at timestamp",
    "subscriptions": "symbol string, origin string, subscribed_at timestamp",
    "instruments": "symbol string, venue string, base_asset string, quote_asset string",
}

BATCH_BYTES_SETTING = "spark.tickflow.batchBytes"
_BATCH_BYTES_PER_CORE = 512 * 1024**2


@dataclass(frozen=True)
class Dataset:
    """Reads the tables of a dataset with their declared schemas."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return read_table(self.spark, table, self.location(table))

    def stream(self, table: str, *, at_once: bool = False) -> DataFrame:
        """Read a table as a streaming DataFrame; see :func:`stream_table`."""
        return stream_table(self.spark, table, self.location(table), at_once=at_once)


def read_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read a Parquet file, or a directory recursively, with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(location, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession, table: str, location: str, *, at_once: bool = False
) -> DataFrame:
    """Stream a table's files as they arrive, processing any backlog in size-limited micro-batches.

    With ``at_once``, the backlog is read in a single micro-batch, for stages that need to sort it.
    """
    return (
        create_file_stream_reader(spark, at_once)
        .schema(SCHEMAS[table])
        .parquet(location)
    )


def create_file_stream_reader(
    spark: SparkSession, at_once: bool = False
) -> DataStreamReader:
    """Create a stream reader with recursive file lookup, limiting bytes per trigger unless ``at_once`` is set."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return (
        reader
        if at_once
        else reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
    )


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch: :data:`BATCH_BYTES_SETTING`, or 512 MiB per core if unset."""
    default_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))
