"""Streaming jobs for raw trades, requests and consumer logs. Each processes all available input and stops."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.plans.runs import Run
from tickflow.sources.dataset import Dataset
from tickflow.sources.topics import FolderTopic
from tickflow.streaming import aggregates, audit, sequential, trade_filters
from tickflow.streaming.arrival import run_in_order
from tickflow.tables.market import WINDOW_COLUMNS, averages_table


def stream_running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the 15-second averages table from the topic and return it."""
    run = Run.new(spark, "stream_running_averages")
    topic = FolderTopic(Dataset(spark, data_dir).location("topic_records"))
    table = run.new_market().averages
    aggregates.start_topic_averages(
        spark, topic, table, run.progress
    ).awaitTermination()
    return table.read(spark).select("uuid", *WINDOW_COLUMNS, "ingest_timestamp")


def stream_sliding_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages over 15-second windows that slide every five seconds."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "stream_sliding_averages")
    table = averages_table(run.path("averages"))
    aggregates.start_sliding_averages(
        dataset.stream("trade_log"), table, run.progress
    ).awaitTermination()
    return table.read(spark).select(*WINDOW_COLUMNS)


def stream_timely_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages over 15-second windows with a one-minute watermark."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "stream_timely_averages")
    table = averages_table(run.path("averages"))
    trades = dataset.stream("trade_log", at_once=True)
    run_in_order(
        aggregates.start_timely_averages, trades, "received_at", table, run.progress
    )
    return table.read(spark).select(*WINDOW_COLUMNS)


def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute OHLC bars, updating them as late trades arrive."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "stream_minute_candles")
    table = aggregates.bars_table(run.path("bars"))
    aggregates.start_minute_bars(
        dataset.stream("trade_log"), table, run.progress
    ).awaitTermination()
    return table.read(spark).drop("turnover", "opened", "closed", "batch_id")


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts separated by inactivity gaps."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "stream_trade_bursts")
    table = aggregates.bursts_table(run.path("bursts"))
    aggregates.start_bursts(
        dataset.stream("trade_log"), table, run.progress
    ).awaitTermination()
    return table.read(spark).drop("absorbed", "batch_id")


def stream_last_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return a ticker table with each symbol's latest trade and high and low prices."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "stream_last_prices")
    table = aggregates.ticker_table(run.path("ticker"))
    aggregates.start_ticker(
        dataset.stream("trade_log"), table, run.progress
    ).awaitTermination()
    return table.read(spark).drop("batch_id")


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once trade stream into a table and return it."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "stream_dedup_trades")
    table = trade_filters.lossless_table(run.path("trades"))
    trade_filters.start_deduplication(
        dataset.stream("trade_log"), table, run.progress
    ).awaitTermination()
    return table.read(spark)


def subscribed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stream to trades that arrived while their symbol had an active subscription."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "subscribed_trades")
    table = trade_filters.subscribed_table(run.path("trades"))
    subscriptions = dataset.location("subscriptions")
    query = trade_filters.start_subscription_filter(
        dataset.stream("trade_log"), table, run.progress, subscriptions
    )
    query.awaitTermination()
    return table.read(spark)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a symbol's price has moved 1% since its last alert, and return the alerts."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "stream_price_alerts")
    table = sequential.alerts_table(run.path("alerts"))
    trades = dataset.stream("trade_log", at_once=True)
    run_in_order(sequential.start_alerts, trades, "seq", table, run.progress)
    return table.read(spark).drop("received_at")


def stream_throttle_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit the stream to 30 requests per minute per client and return the decisions."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "stream_throttle_requests")
    table = sequential.decisions_table(run.path("decisions"))
    requests = dataset.stream("api_requests", at_once=True)
    run_in_order(sequential.start_throttle, requests, "request_id", table, run.progress)
    return table.read(spark).drop("requested_at")


def stream_unprocessed_records(
    spark: SparkSession, data_dir: str, group: str = "audit"
) -> DataFrame:
    """Match topic records against a consumer group's log and return those not processed within one minute."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "stream_unprocessed_records")
    table = audit.overdue_table(run.path("overdue"))
    query = audit.start_audit(
        dataset.stream("topic_records"),
        dataset.stream("consumer_log"),
        table,
        run.progress,
        group,
    )
    query.awaitTermination()
    return table.read(spark).drop("cleared", "batch_id")
