"""Streaming jobs that write a topic to the keyed trades table, an insert-only trades table or an archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import from_epoch_ms
from tickflow.operators.envelopes import (
    decode_records,
    extract_topic_trades,
    extract_dead_letters,
    with_envelope,
)
from tickflow.operators.subscriptions import filter_subscribed_symbols
from tickflow.operators.trades import build_table_rows
from tickflow.schemas.avro_schema import load_schema
from tickflow.settings import require_settings
from tickflow.sources.dataset import read_table
from tickflow.sources.topics import POSITION_COLUMNS, Topic, records_table
from tickflow.streaming.runner import Progress, cached, for_each_batch
from tickflow.tables.connector import ConnectorTradesTable
from tickflow.tables.epochs import get_batch_precedence, with_batch_time
from tickflow.tables.insert_only import InsertOnlyTable
from tickflow.tables.keyed import KeyedTable
from tickflow.tables.market import Precedence
from tickflow.tables.quarantine import dead_letters_table


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    table: KeyedTable | ConnectorTradesTable,
    quarantine: str,
    progress: Progress,
    *,
    schema_path: str | None = None,
    subscriptions: str | None = None,
    fail_fast: bool = False,
    run: int = 1,
) -> StreamingQuery:
    """Decode the topic and upsert its trades by symbol and trade time.

    Undecodable payloads and trades with invalid timestamps are written to ``quarantine``. A write
    error fails the query, and the batch is replayed on restart.

    Args:
        schema_path: Path to the message schema. Defaults to the bundled schema.
        subscriptions: Path to a subscriptions table used to filter symbols. Reloaded for every batch.
        fail_fast: Fail the query on an undecodable payload, before its batch is written.
        run: Run number, stored with every row that this run writes.
    """
    require_settings(topic=topic, table=table, quarantine=quarantine, progress=progress)
    schema = load_schema(schema_path)
    quarantine_table = dead_letters_table(quarantine)
    table.create(spark)

    def process_batch(records: DataFrame, _batch_id: int) -> None:
        precedence = (
            get_batch_precedence(table, records)
            if isinstance(table, KeyedTable)
            else Precedence.STREAMED
        )
        # Repartition only to parallelize decoding. The upsert deduplicates, so no sort is needed here.
        with cached(
            with_envelope(records.repartition(*POSITION_COLUMNS), schema)
        ) as decoded:
            if fail_fast and (
                corrupt := decoded.filter(isnull("envelope"))
                .select(*POSITION_COLUMNS)
                .first()
            ):
                raise ValueError(f"the payload at {corrupt} does not decode")
            trades = extract_topic_trades(decoded)
            if subscriptions:
                trades = filter_subscribed_symbols(
                    trades, read_table(spark, "subscriptions", subscriptions)
                )
            table.upsert(to_trade_rows(trades, precedence, run))
            quarantine_table.insert_new(
                extract_dead_letters(decoded).dropDuplicates(
                    list(quarantine_table.key)
                ),
                times=decoded,
            )

    return for_each_batch(
        with_batch_time(topic.stream(spark, progress.checkpoint)),
        process_batch,
        progress,
    )


def to_trade_rows(trades: DataFrame, precedence: int, run: int = 1) -> DataFrame:
    """Convert topic trades to rows of the trades table, where key conflicts resolve to the latest topic position."""
    return build_table_rows(
        trades,
        source=col("topic"),
        precedence=precedence,
        partition="partition_id",
        offset="msg_offset",
        pos="pos",
        run=run,
    )


def decoded_trades_table(location: str) -> InsertOnlyTable:
    """Define the table of all trades in a topic, including those with the same symbol and trade time."""
    return InsertOnlyTable(
        location=location,
        columns="""
            partition_id bigint, msg_offset bigint, pos int, symbol string, price double,
            volume double, trade_timestamp timestamp, produced_at timestamp
        """,
        key=(*POSITION_COLUMNS, "pos"),
        time_column="produced_at",
    )


def start_tail(
    spark: SparkSession,
    topic: Topic,
    location: str,
    progress: Progress,
    *,
    schema_path: str | None = None,
) -> StreamingQuery:
    """Append each trade in the topic exactly once to the :func:`decoded_trades_table` at ``location``."""
    schema = load_schema(schema_path)
    table = decoded_trades_table(location)

    def process_batch(records: DataFrame, _batch_id: int) -> None:
        trades = extract_topic_trades(decode_records(records, schema))
        table.insert_new(
            trades.withColumn("trade_timestamp", from_epoch_ms("trade_ms")),
            times=records,
        )

    return for_each_batch(
        topic.stream(spark, progress.checkpoint), process_batch, progress
    )


def start_archive(
    spark: SparkSession, topic: Topic, location: str, progress: Progress
) -> StreamingQuery:
    """Copy each raw record exactly once to a date-partitioned archive that can be read as a topic."""
    archive_table = records_table(location)

    def process_batch(records: DataFrame, _batch_id: int) -> None:
        archive_table.insert_new(
            records.dropDuplicates(list(POSITION_COLUMNS)), times=records
        )

    return for_each_batch(
        topic.stream(spark, progress.checkpoint), process_batch, progress
    )
