"""Streaming queries that deduplicate and filter raw trades, writing each exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.subscriptions import filter_since_subscription
from tickflow.settings import require_settings
from tickflow.sources.dataset import SCHEMAS, read_table
from tickflow.streaming.runner import Progress, for_each_batch
from tickflow.tables.insert_only import InsertOnlyTable


def lossless_table(location: str) -> InsertOnlyTable:
    """Return the table definition for the deduplicated trade log."""
    return InsertOnlyTable(
        location=location,
        columns=SCHEMAS["trade_log"],
        key=("seq",),
        time_column="received_at",
    )


def start_deduplication(
    trade_log: DataFrame, table: InsertOnlyTable, progress: Progress
) -> StreamingQuery:
    """Deduplicate an at-least-once stream into a :func:`lossless_table`, however late duplicates arrive."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.insert_new(batch_df.dropDuplicates(["seq"]), times=batch_df)

    return for_each_batch(trade_log, process_batch, progress)


def subscribed_table(location: str) -> InsertOnlyTable:
    """Return the table definition for trades in subscribed symbols."""
    return InsertOnlyTable(
        location=location,
        columns="""
            seq bigint, symbol string, price double, volume double, received_at timestamp,
            subscribed_since timestamp
        """,
        key=("seq",),
        time_column="received_at",
    )


def start_subscription_filter(
    trade_log: DataFrame, table: InsertOnlyTable, progress: Progress, subscriptions: str
) -> StreamingQuery:
    """Append trades in subscribed symbols to a :func:`subscribed_table`.

    The table at ``subscriptions`` is reloaded for every batch, so new subscriptions apply without a restart.
    """
    require_settings(subscriptions=subscriptions)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        subscribed_df = filter_since_subscription(
            batch_df, read_table(batch_df.sparkSession, "subscriptions", subscriptions)
        )
        table.insert_new(subscribed_df.dropDuplicates(["seq"]), times=batch_df)

    return for_each_batch(
        trade_log.drop("trade_ms", "conditions"), process_batch, progress
    )
