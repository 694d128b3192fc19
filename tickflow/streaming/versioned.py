"""Streaming ingestion from a topic with multiple message schema versions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.envelopes import (
    TRADE_FIELDS,
    extract_topic_trades,
    extract_dead_letters,
)
from tickflow.operators.evolution import decode_versions
from tickflow.schemas.avro_schema import to_spark_type, get_trade_schema
from tickflow.schemas.registry import SchemaRegistry
from tickflow.sources.topics import Topic
from tickflow.streaming.processor import to_trade_rows
from tickflow.streaming.runner import Progress, cached, for_each_batch
from tickflow.tables.epochs import get_batch_precedence, with_batch_time
from tickflow.tables.keyed import KeyedTable
from tickflow.tables.market import trades_table
from tickflow.tables.quarantine import dead_letters_table


def versioned_trades_table(location: str, registry: SchemaRegistry) -> KeyedTable:
    """Return the trades table definition extended with ``schema_version`` and fields added by schema evolution.

    Files written before a field was registered return null for that column.
    """
    table = trades_table(location)
    new_fields = (
        field
        for field in to_spark_type(get_trade_schema(registry.latest))
        if field.name not in TRADE_FIELDS
    )
    columns = [
        table.columns,
        "schema_version int",
        *(f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields),
    ]
    return replace(table, columns=", ".join(columns))


def start_versioned_ingest(
    spark: SparkSession,
    topic: Topic,
    registry: SchemaRegistry,
    location: str,
    quarantine_location: str,
    progress: Progress,
) -> StreamingQuery:
    """Upsert trades from all registered schema versions into the :func:`versioned_trades_table`."""
    table = versioned_trades_table(location, registry)
    quarantine_table = dead_letters_table(quarantine_location)
    table.create(spark)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(decode_versions(batch_df, registry)) as decoded_df:
            table.upsert(
                to_trade_rows(
                    extract_topic_trades(decoded_df, "schema_version"),
                    get_batch_precedence(table, batch_df),
                )
            )
            quarantine_table.insert_new(extract_dead_letters(decoded_df))

    return for_each_batch(
        with_batch_time(topic.stream(spark, progress.checkpoint)),
        process_batch,
        progress,
    )
