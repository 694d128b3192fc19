"""Commands that start a streaming job and wait for it to terminate."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from tickflow.cli.options import TOPIC_OPTIONS, CommandGroup, Invocation
from tickflow.operators.alerts import PriceMove
from tickflow.operators.throttle import RateLimit
from tickflow.schemas.registry import SchemaRegistry
from tickflow.sources.dataset import stream_table
from tickflow.streaming import aggregates, processor, sequential, trade_filters
from tickflow.streaming.arrival import run_in_order
from tickflow.streaming.audit import overdue_table, start_audit
from tickflow.streaming.catch_up import run_catch_up
from tickflow.streaming.consumer import Consumer
from tickflow.streaming.delivery import start_delivery
from tickflow.streaming.flow import run_flow
from tickflow.streaming.producer import start_producer
from tickflow.streaming.runner import Progress
from tickflow.streaming.versioned import start_versioned_ingest
from tickflow.tables.connector import ExternalStore, cassandra_trades_table
from tickflow.tables.folder import FolderTable
from tickflow.tables.market import averages_table

commands = CommandGroup()


@commands.add(
    "frames quarantine checkpoint", f"frame_format {TOPIC_OPTIONS} schema interval"
)
def produce(job: Invocation) -> None:
    """Validate captured frames and publish the valid ones to the topic."""
    stream_args = (job.source, job.topic, job.quarantine, job.progress)
    start_producer(job.spark, *stream_args, schema_path=job.schema).awaitTermination()


@commands.add(
    "quarantine checkpoint",
    f"{TOPIC_OPTIONS} tables namespace cassandra_keyspace cassandra_table schema subscriptions on_corrupt run interval",
)
def ingest(job: Invocation) -> None:
    """Upsert trades from the topic into the trades table."""
    use_cassandra = job.cassandra_keyspace is not None
    table = (
        cassandra_trades_table(job.cassandra_keyspace, job.cassandra_table)
        if use_cassandra
        else job.market.trades
    )
    stream_args = (job.topic, table, job.quarantine, job.progress)
    processor.start_ingest(
        job.spark,
        *stream_args,
        schema_path=job.schema,
        subscriptions=job.subscriptions,
        fail_fast=job.on_corrupt == "fail",
        run=job.run,
    ).awaitTermination()


@commands.add(
    "tables quarantine output checkpoint", f"{TOPIC_OPTIONS} namespace max_records"
)
def catch_up(job: Invocation) -> None:
    """Upsert a topic's backlog in bounded batches and track which batch processed each record."""
    stream_args = (
        job.topic,
        job.market.trades,
        job.quarantine,
        job.output,
        Progress(job.checkpoint),
    )
    run_catch_up(job.spark, *stream_args, job.max_records)


@commands.add(
    "checkpoint", f"{TOPIC_OPTIONS} store_format store_options namespace interval"
)
def deliver(job: Invocation) -> None:
    """Stream updates from the topic to the trades and averages tables in an external store."""
    store = ExternalStore(job.store_format, job.store_options, job.namespace)
    start_delivery(job.spark, job.topic, store, job.progress).awaitTermination()


@commands.add(
    "frames tables quarantine checkpoint",
    f"frame_format {TOPIC_OPTIONS} namespace schema subscriptions interval",
)
def flow(job: Invocation) -> None:
    """Run the end-to-end pipeline: table setup, producer and processor."""
    stream_args = (job.source, job.topic, job.market, job.quarantine, job.progress)
    run_flow(
        job.spark, *stream_args, schema_path=job.schema, subscriptions=job.subscriptions
    )


@commands.add(
    "schema_registry output quarantine checkpoint", f"{TOPIC_OPTIONS} interval"
)
def ingest_versions(job: Invocation) -> None:
    """Upsert trades from a topic with multiple message schema versions."""
    stream_args = (
        job.topic,
        SchemaRegistry.from_folder(job.schema_registry),
        job.output,
        job.quarantine,
        job.progress,
    )
    start_versioned_ingest(job.spark, *stream_args).awaitTermination()


@commands.add("group output checkpoint", f"{TOPIC_OPTIONS} schema interval")
def consume(job: Invocation) -> None:
    """Read Avro and JSON payloads as a consumer group and write trades, log lines, dead letters and counters."""
    consumer = Consumer(job.topic, job.group, job.output, job.schema)
    consumer.start(job.spark, job.progress, log_lines=True).awaitTermination()


@commands.add("output checkpoint", f"{TOPIC_OPTIONS} schema interval")
def tail(job: Invocation) -> None:
    """Append every trade from the topic to the output directory."""
    processor.start_tail(
        job.spark, job.topic, job.output, job.progress, schema_path=job.schema
    ).awaitTermination()


@commands.add("output checkpoint", f"{TOPIC_OPTIONS} interval")
def archive(job: Invocation) -> None:
    """Archive raw topic records, partitioned by date."""
    processor.start_archive(
        job.spark, job.topic, job.output, job.progress
    ).awaitTermination()


@commands.add("tables checkpoint", f"{TOPIC_OPTIONS} namespace schema interval")
def averages(job: Invocation) -> None:
    """Incrementally update the averages table from the topic."""
    stream_args = (job.topic, job.market.averages, job.progress)
    aggregates.start_topic_averages(
        job.spark, *stream_args, schema_path=job.schema
    ).awaitTermination()


@commands.add("trade_log tables checkpoint", "namespace interval")
def timely_averages(job: Invocation) -> None:
    """Keep the averages table current from raw trades, leaving late ones to repair-averages."""
    _run_trade_stream(
        job, aggregates.start_timely_averages, job.market.averages, order="received_at"
    )


@commands.add("trade_log output checkpoint", "interval")
def sliding_averages(job: Invocation) -> None:
    """Compute averages over 15-second windows that slide every five seconds."""
    _run_trade_stream(
        job, aggregates.start_sliding_averages, averages_table(job.output)
    )


@commands.add("trade_log output checkpoint", "interval")
def bars(job: Invocation) -> None:
    """Aggregate trades into one-minute price bars."""
    _run_trade_stream(
        job, aggregates.start_minute_bars, aggregates.bars_table(job.output)
    )


@commands.add("trade_log output checkpoint", "interval")
def bursts(job: Invocation) -> None:
    """Track bursts of trades for each symbol."""
    _run_trade_stream(job, aggregates.start_bursts, aggregates.bursts_table(job.output))


@commands.add("trade_log output checkpoint", "interval")
def ticker(job: Invocation) -> None:
    """Track the latest trade and the high and low prices for each symbol."""
    _run_trade_stream(job, aggregates.start_ticker, aggregates.ticker_table(job.output))


@commands.add("trade_log output checkpoint", "interval")
def deduplicate(job: Invocation) -> None:
    """Deduplicate raw trades and store each one exactly once."""
    _run_trade_stream(
        job, trade_filters.start_deduplication, trade_filters.lossless_table(job.output)
    )


@commands.add("trade_log subscriptions output checkpoint", "interval")
def subscribed(job: Invocation) -> None:
    """Filter raw trades to subscribed symbols."""
    table = trade_filters.subscribed_table(job.output)
    _run_trade_stream(
        job, trade_filters.start_subscription_filter, table, job.subscriptions
    )


@commands.add("trade_log output checkpoint", "threshold interval")
def alerts(job: Invocation) -> None:
    """Emit an alert when the price change since the previous alert reaches the threshold."""
    table = sequential.alerts_table(job.output)
    _run_trade_stream(
        job, sequential.start_alerts, table, PriceMove(job.threshold), order="seq"
    )


@commands.add("trade_log profiles output checkpoint", "interval")
def anomalies(job: Invocation) -> None:
    """Compute anomaly scores for raw trades using the fitted profiles."""
    _run_trade_stream(
        job,
        sequential.start_anomaly_scores,
        sequential.scores_table(job.output),
        job.profiles,
        order="seq",
    )


@commands.add("requests output checkpoint", "max_requests window_seconds interval")
def throttle(job: Invocation) -> None:
    """Apply a rate limit to incoming API requests."""
    rate_limit = RateLimit(job.max_requests, job.window_seconds)
    table = sequential.decisions_table(job.output)
    requests_df = stream_table(job.spark, "api_requests", job.requests, at_once=True)
    run_in_order(
        sequential.start_throttle,
        requests_df,
        "request_id",
        table,
        job.progress,
        rate_limit,
    )


@commands.add("consumer_log group output checkpoint", f"{TOPIC_OPTIONS} interval")
def audit(job: Invocation) -> None:
    """Report topic records that a consumer group did not process within one minute."""
    records_df = job.topic.stream(job.spark, job.checkpoint)
    consumer_log_df = stream_table(job.spark, "consumer_log", job.consumer_log)
    start_audit(
        records_df, consumer_log_df, overdue_table(job.output), job.progress, job.group
    ).awaitTermination()


def _run_trade_stream(
    job: Invocation,
    start_query: Callable[..., StreamingQuery],
    table: FolderTable,
    *stream_args: object,
    order: str = "",
) -> None:
    trades_df = stream_table(job.spark, "trade_log", job.trade_log, at_once=bool(order))
    if order:
        run_in_order(start_query, trades_df, order, table, job.progress, *stream_args)
    else:
        start_query(trades_df, table, job.progress, *stream_args).awaitTermination()
