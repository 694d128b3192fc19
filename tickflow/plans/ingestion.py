"""Ingestion jobs that move data from the feed through the topic into the trades table."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, lower

from tickflow.functions.avro_encoding import leading_array_length
from tickflow.functions.log_lines import format_trade_line
from tickflow.functions.times import floor_time
from tickflow.operators.averages import WINDOW_SECONDS
from tickflow.operators.reads import get_latest_trades
from tickflow.operators.topic_health import build_archive_manifest
from tickflow.plans.runs import Run
from tickflow.sources.dataset import Dataset
from tickflow.sources.frames import FrameSource
from tickflow.sources.topics import POSITION_COLUMNS, FolderTopic, records_table
from tickflow.streaming import catch_up, processor
from tickflow.streaming.consumer import Consumer
from tickflow.streaming.delivery import start_delivery
from tickflow.streaming.flow import run_flow
from tickflow.streaming.producer import start_producer
from tickflow.tables.connector import ExternalStore, build_cassandra_ddl
from tickflow.tables.maintenance import load_trades
from tickflow.tables.market import AVERAGES, TRADE_COLUMNS, TRADES, trades_table
from tickflow.tables.retention import expire_records
from tickflow.workspace import write_and_reload

STOPPED_AT = datetime(2025, 3, 4, 12, tzinfo=UTC)
FIRST_STARTED_AT = datetime(2025, 3, 5, tzinfo=UTC)
CONSUMER_GROUP = "side-consumer"


def publish_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the captured frames and return the published Avro payloads."""
    run = Run.new(spark, "publish_frames")
    frames = FrameSource(Dataset(spark, data_dir).location("feed_frames"))
    topic = FolderTopic(run.path("topic"))
    start_producer(
        spark, frames, topic, run.path("quarantine"), run.progress
    ).awaitTermination()
    return topic.read(spark).select(
        col("msg_offset").alias("frame_id"),
        leading_array_length("payload").alias("trade_count"),
        lower(F.hex("payload")).alias("payload_hex"),
    )


def ingest_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty trades table and return that table."""
    run = Run.new(spark, "ingest_trade_stream")
    topic = FolderTopic(Dataset(spark, data_dir).location("topic_records"))
    table = run.new_market().trades
    processor.start_ingest(
        spark, topic, table, run.path("quarantine"), run.progress
    ).awaitTermination()
    return table.read(spark).select(*TRADE_COLUMNS)


def resume_trade_stream(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Upsert the topic's trades into the stored trades in two streaming runs, simulating a restart.

    The first run processes records produced before ``stopped_at``. The rest arrive while the job is
    down, and the second run resumes from the checkpoint to process them. ``written_by`` identifies
    the run that wrote each row, and is 0 for an existing row that neither run overwrote.
    """
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "resume_trade_stream")
    table = trades_table(run.path("trades"))
    topic = FolderTopic(run.path("topic"))
    load_trades(table, dataset.read("stored_trades"))
    before_stop = col("produced_at") < stopped_at
    for run_number, arrival_filter in enumerate((before_stop, ~before_stop), start=1):
        dataset.read("topic_records").filter(arrival_filter).write.mode(
            "append"
        ).parquet(topic.location)
        query = processor.start_ingest(
            spark, topic, table, run.path("quarantine"), run.progress, run=run_number
        )
        query.awaitTermination()
    return (
        table.read(spark).select(*TRADE_COLUMNS, "written_by").drop("ingest_timestamp")
    )


def tail_topic_from_latest(
    spark: SparkSession, data_dir: str, started_at: datetime = FIRST_STARTED_AT
) -> DataFrame:
    """Consume the topic from its latest offsets as of ``started_at`` and return all subsequent trades."""
    run = Run.new(spark, "tail_topic_from_latest")
    location = Dataset(spark, data_dir).location("topic_records")
    topic = FolderTopic(location, start="latest", latest_as_of=started_at)
    processor.start_tail(
        spark, topic, run.path("trades"), run.progress
    ).awaitTermination()
    return (
        processor.decoded_trades_table(run.path("trades"))
        .read(spark)
        .drop("produced_at")
    )


def feed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup, the producer and the processor on the frames, and return trades for subscribed symbols."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "feed_to_table")
    market = run.new_market()
    run_flow(
        spark,
        FrameSource(dataset.location("feed_frames")),
        FolderTopic(run.path("topic")),
        market,
        run.path("quarantine"),
        run.progress,
        subscriptions=dataset.location("subscriptions"),
    )
    return market.trades.read(spark).select(*TRADE_COLUMNS)


def latest_feed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed end to end and return the ten latest trades for each symbol."""
    return get_latest_trades(feed_to_table(spark, data_dir))


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw topic records into a date-partitioned archive and return its manifest."""
    run = Run.new(spark, "archive_topic")
    topic = FolderTopic(Dataset(spark, data_dir).location("topic_records"))
    processor.start_archive(
        spark, topic, run.path("archive"), run.progress
    ).awaitTermination()
    return build_archive_manifest(records_table(run.path("archive")).read(spark))


def expire_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention (24 hours, 1 GiB per partition) to a topic copy and report expired and retained records."""
    topic = FolderTopic(Run.new(spark, "expire_topic_records").path("topic"))
    write_and_reload(Dataset(spark, data_dir).read("topic_records"), topic.location)
    return expire_records(spark, topic)


def consume_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the side consumer on the topic and return the typed trades it emitted."""
    run = Run.new(spark, "consume_trades")
    topic = FolderTopic(Dataset(spark, data_dir).location("topic_records"))
    consumer = Consumer(topic, CONSUMER_GROUP, run.folder)
    consumer.start(spark, run.progress).awaitTermination()
    return consumer.trades.read(spark).drop("produced_at")


def stream_consumer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the side consumer in count-only mode and return its final counter values."""
    run = Run.new(spark, "stream_consumer_metrics")
    topic = FolderTopic(Dataset(spark, data_dir).location("topic_records"))
    consumer = Consumer(topic, CONSUMER_GROUP, run.folder)
    consumer.start(spark, run.progress, count_only=True).awaitTermination()
    return consumer.counters(spark)


def log_consumed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the side consumer with trade logging and return each trade's topic position and log line."""
    run = Run.new(spark, "log_consumed_trades")
    topic = FolderTopic(Dataset(spark, data_dir).location("topic_records"))
    consumer = Consumer(topic, CONSUMER_GROUP, run.folder)
    consumer.start(spark, run.progress, log_lines=True).awaitTermination()
    return consumer.trades.read(spark).select(
        *POSITION_COLUMNS, "pos", format_trade_line().alias("log_line")
    )


def catch_up_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest up to a quarter of the topic's backlog per batch and return each record's batch assignment."""
    run = Run.new(spark, "catch_up_topic")
    topic = FolderTopic(Dataset(spark, data_dir).location("topic_records"))
    batch_size = max(
        1, math.ceil(topic.read(spark).select(*POSITION_COLUMNS).distinct().count() / 4)
    )
    catch_up_args = (
        topic,
        trades_table(run.path("trades")),
        run.path("quarantine"),
        run.path("account"),
        run.progress,
    )
    catch_up.run_catch_up(spark, *catch_up_args, max_records=batch_size)
    return (
        catch_up.batch_audit_table(run.path("account")).read(spark).drop("produced_at")
    )


def deliver_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the DDL, populate a Parquet external store and return its averages with stored trade counts."""
    run = Run.new(spark, "deliver_to_store")
    topic = FolderTopic(Dataset(spark, data_dir).location("topic_records"))
    store = ExternalStore("parquet", {"path": run.path("store")})
    ddl_statements = spark.range(1, numPartitions=1).select(
        explode(lit(build_cassandra_ddl(store.namespace)))
    )
    ddl_statements.write.text(run.path("definitions"))
    start_delivery(spark, topic, store, run.progress).awaitTermination()
    window_start = floor_time("trade_timestamp", WINDOW_SECONDS).alias(
        "ingest_timestamp"
    )
    trade_counts = (
        store.read(spark, TRADES)
        .groupBy("symbol", window_start)
        .agg(count("*").alias("stored_count"))
    )
    averages = store.read(spark, AVERAGES)
    return averages.join(trade_counts, ["ingest_timestamp", "symbol"]).select(
        *averages.columns, "stored_count"
    )
