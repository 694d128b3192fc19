"""Health reports for the feed, the topic, its consumers and the trades table."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import (
    census,
    consumer_health,
    feed_health,
    subscriptions,
    throttle,
    topic_health,
    trade_health,
)
from tickflow.sources.dataset import Dataset


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute in which an open connection delivered no frames."""
    return feed_health.find_feed_gaps(Dataset(spark, data_dir).read("feed_frames"))


def feed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per symbol how many published trades reach the table and why the rest are dropped."""
    dataset = Dataset(spark, data_dir)
    return feed_health.compute_trade_funnel(
        dataset.read("feed_frames"), dataset.read("subscriptions")
    )


def resent_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trade frames resent by the feed, whose trades would be double-counted."""
    return feed_health.find_resent_frames(Dataset(spark, data_dir).read("feed_frames"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's keys and value types per day to detect schema drift early."""
    return census.profile_fields(Dataset(spark, data_dir).read("feed_frames"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that are missing from the topic's archive."""
    return topic_health.offset_gaps(Dataset(spark, data_dir).read("topic_records"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly record, byte and trade counts and the peak rate for each partition."""
    return topic_health.compute_throughput(
        Dataset(spark, data_dir).read("topic_records")
    )


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records each consumer group reads on restart, from its committed offset or else the earliest."""
    dataset = Dataset(spark, data_dir)
    return consumer_health.find_unread_records(
        dataset.read("consumer_log"), dataset.read("topic_records")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag and count unread records past the one-day retention period."""
    dataset = Dataset(spark, data_dir)
    return consumer_health.compute_consumer_lag(
        dataset.read("consumer_log"), dataset.read("topic_records")
    )


def consumer_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact hourly percentiles of produce-to-consume latency for each consumer group."""
    dataset = Dataset(spark, data_dir)
    return consumer_health.compute_consumer_delays(
        dataset.read("consumer_log"), dataset.read("topic_records")
    )


def reprocessed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that a consumer group processed more than once and the time spent reprocessing them."""
    return consumer_health.find_reprocessed_records(
        Dataset(spark, data_dir).read("consumer_log")
    )


def processing_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message count and total and mean processing time, per consumer group and overall."""
    return consumer_health.summarize_processing_times(
        Dataset(spark, data_dir).read("consumer_log")
    )


def metrics_at_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the message count, error count and mean processing time a consumer reports at each commit."""
    dataset = Dataset(spark, data_dir)
    return consumer_health.compute_commit_metrics(
        dataset.read("consumer_log"), dataset.read("topic_records")
    )


def throttle_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each request as allowed or rejected under a per-client rate limit of 30 requests per minute."""
    return throttle.throttle(Dataset(spark, data_dir).read("api_requests"))


def delay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's send time when rate-limited requests are queued instead of rejected."""
    return throttle.delay_requests(Dataset(spark, data_dir).read("api_requests"))


def trade_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw trades per hour."""
    dataset = Dataset(spark, data_dir)
    return trade_health.profile_quality(
        dataset.read("trade_log"), dataset.read("instruments")
    )


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trades that arrived out of order by more than one averaging window."""
    return trade_health.find_late_trades(Dataset(spark, data_dir).read("trade_log"))


def overwrite_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trades and volume lost to collisions on the table's (symbol, millisecond) key."""
    return trade_health.compute_overwrite_loss(
        Dataset(spark, data_dir).read("trade_log")
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact hourly percentiles of the latency from trade time to ingestion."""
    return trade_health.compute_ingest_latency(
        Dataset(spark, data_dir).read("stored_trades")
    )


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic's trades against the table, reporting matched, mismatched and missing trades."""
    dataset = Dataset(spark, data_dir)
    return trade_health.reconcile(
        dataset.read("topic_records"), dataset.read("stored_trades")
    )


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each subscribed symbol's stored trades are live, stale or missing."""
    dataset = Dataset(spark, data_dir)
    return subscriptions.compute_symbol_freshness(
        dataset.read("subscriptions"), dataset.read("stored_trades")
    )
