"""Filter trades to subscribed symbols. Symbols must match exactly, and nulls never match.

The joins have no broadcast hint, so the planner broadcasts subscriptions only when their files are small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from tickflow.functions.times import HOUR, add_seconds


def filter_subscribed_symbols(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Keep trades whose symbol is in ``subscriptions``, regardless of subscription time."""
    return trades.join(subscriptions.select("symbol"), "symbol", "left_semi")


def get_startup_symbols(subscriptions: DataFrame) -> DataFrame:
    """Return the subscriptions that are sent on every new connection."""
    return subscriptions.filter(col("origin") == "startup")


def get_first_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return the earliest subscription time per symbol, ignoring later resubscriptions."""
    valid_subscriptions = subscriptions.filter(isnotnull("symbol"))
    return valid_subscriptions.groupBy("symbol").agg(
        F.min("subscribed_at").alias("subscribed_since")
    )


def filter_since_subscription(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Keep trades received at or after their symbol's first subscription."""
    subscribed_trades = trades.join(get_first_subscriptions(subscriptions), "symbol")
    return subscribed_trades.filter(col("subscribed_since") <= col("received_at"))


def compute_symbol_freshness(
    subscriptions: DataFrame, stored: DataFrame, stale_after_seconds: int = HOUR
) -> DataFrame:
    """Mark each subscribed symbol ``live``, ``stale`` or ``never`` as of the table's last write."""
    last_ingest_time = stored.agg(F.max("ingest_timestamp")).scalar()
    activity = stored.groupBy("symbol").agg(
        count("*").alias("trade_count"), F.max("trade_timestamp").alias("last_trade_at")
    )
    status = (
        when(isnull("last_trade_at"), "never")
        .when(
            add_seconds("last_trade_at", stale_after_seconds) < last_ingest_time,
            "stale",
        )
        .otherwise("live")
    )
    symbols = get_first_subscriptions(subscriptions).join(activity, "symbol", "left")
    return symbols.fillna({"trade_count": 0}).withColumn("status", status)
