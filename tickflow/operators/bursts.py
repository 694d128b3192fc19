"""Sessionization of each symbol's trades into bursts separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    lit,
    when,
)

from tickflow.functions.columns import null_as_false
from tickflow.functions.numbers import positive_or_zero
from tickflow.functions.times import window_index, add_seconds
from tickflow.operators.trades import filter_keyed_trades

GAP_SECONDS = 15


def build_partial_bursts(
    trades: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate deduplicated trades into partial bursts per symbol, using periods too short to contain a gap."""
    return (
        filter_keyed_trades(trades)
        .groupBy("symbol", window_index("trade_timestamp", gap_seconds).alias("period"))
        .agg(
            F.min("trade_timestamp").alias("first_trade_at"),
            F.max("trade_timestamp").alias("last_trade_at"),
            count("*").alias("trade_count"),
            F.sum(positive_or_zero("volume")).alias("total_volume"),
        )
        .drop("period")
    )


def compute_burst_changes(
    existing: DataFrame, partial_bursts: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Merge new partial bursts with existing bursts and return only the changed rows.

    The result has every burst that includes a new partial burst, plus every existing burst that was
    merged into an earlier-starting one, flagged as ``absorbed``.
    """
    combined = existing.withColumn("is_new", lit(False)).unionByName(
        partial_bursts.withColumn("is_new", lit(True))
    )
    sessionized = _with_burst_start(combined, gap_seconds)
    is_absorbed = ~col("is_new") & (col("first_trade_at") != col("burst_start"))
    exploded = sessionized.withColumn(
        "absorbed", explode(array_distinct(array(lit(False), is_absorbed)))
    )
    start = when(col("absorbed"), col("first_trade_at")).otherwise(col("burst_start"))
    merged = exploded.groupBy("symbol", start.alias("first_trade_at"), "absorbed").agg(
        F.max("last_trade_at").alias("last_trade_at"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_volume").alias("total_volume"),
        bool_or("is_new").alias("is_new"),
    )
    return merged.filter("is_new OR absorbed").drop("is_new")


def _with_burst_start(partial_bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``burst_start``, the start time of the burst each row belongs to. Input intervals may overlap."""
    symbol_spec = Window.partitionBy("symbol").orderBy("first_trade_at")
    max_prev_end = F.max("last_trade_at").over(
        symbol_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = null_as_false(
        col("first_trade_at") <= add_seconds(max_prev_end, gap_seconds)
    )
    with_starts = partial_bursts.withColumn(
        "burst_start", when(~is_continuation, col("first_trade_at"))
    )
    return with_starts.withColumn("burst_start", F.max("burst_start").over(symbol_spec))
