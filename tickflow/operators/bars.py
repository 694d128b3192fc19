"""OHLCV bars and other price resampling for charts.

Each operator first aggregates trades per symbol and period, so downstream row counts are bounded
by the number of periods, regardless of how heavily a symbol trades.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from tickflow.functions.columns import ColumnOrName
from tickflow.functions.numbers import is_positive
from tickflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    window_index,
    utc_date,
)
from tickflow.operators.trades import has_turnover, trade_value
from tickflow.settings import SettingError

CANDLE_WIDTHS = (MINUTE, 5 * MINUTE, HOUR, DAY)


def compute_closes(trades: DataFrame, period_seconds: int) -> DataFrame:
    """Return the open and close price per symbol and period, omitting periods with no valid price."""
    time_col = "trade_timestamp"
    return (
        trades.filter(is_positive("price"))
        .groupBy("symbol", floor_time(time_col, period_seconds).alias("period_start"))
        .agg(
            min_by("price", time_col).alias("open_price"),
            max_by("price", time_col).alias("close_price"),
            F.max(time_col).alias("closed_at"),
            count("*").alias("trade_count"),
        )
    )


def build_bars(
    trades: DataFrame, width_seconds: int, order: ColumnOrName = "trade_timestamp"
) -> DataFrame:
    """Build fixed-width OHLCV bars. ``opened`` and ``closed`` hold the ``order`` value of the first and last trade."""
    return (
        trades.filter(has_turnover())
        .groupBy(
            "symbol", floor_time("trade_timestamp", width_seconds).alias("bar_start")
        )
        .agg(
            min_by("price", order).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", order).alias("close_price"),
            count("*").alias("trade_count"),
            F.sum("volume").alias("total_volume"),
            F.sum(trade_value()).alias("turnover"),
            F.min(order).alias("opened"),
            F.max(order).alias("closed"),
        )
    )


def merge_bars(
    parts: DataFrame, keys: Sequence[str] = ("symbol", "bar_start")
) -> DataFrame:
    """Merge partial bars by ``keys``. Equivalent to building each bar from all the underlying trades."""
    return parts.groupBy(*keys).agg(
        min_by("open_price", "opened").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "closed").alias("close_price"),
        *(
            F.sum(name).alias(name)
            for name in ("trade_count", "total_volume", "turnover")
        ),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def build_candles(
    trades: DataFrame, widths: Sequence[int] = CANDLE_WIDTHS
) -> DataFrame:
    """Build bars of several widths in one pass by rolling up the narrowest bars."""
    min_width = min(widths)
    if any(width % min_width for width in widths):
        raise SettingError(f"every width must be a multiple of {min_width} s")
    partial_bars = (
        build_bars(trades, min_width)
        .withColumn("width_seconds", explode(lit(list(widths))))
        .withColumn("bar_start", floor_time("bar_start", col("width_seconds")))
    )
    merged = merge_bars(partial_bars, ("symbol", "width_seconds", "bar_start"))
    vwap = col("turnover") / col("total_volume")
    return merged.withColumn("vwap", vwap).drop("turnover", "opened", "closed")


def downsample_for_chart(trades: DataFrame, period_seconds: int = HOUR) -> DataFrame:
    """Downsample to the first, last, lowest-priced and highest-priced trade per symbol and period.

    Price ties go to the earliest trade. A trade that meets several criteria is returned once.
    """
    trade_micros = unix_micros("trade_timestamp")
    point = struct("trade_timestamp", "price")
    point_aggs: dict[str, Column] = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_low": min_by(point, struct("price", trade_micros)),
        "is_high": max_by(point, struct("price", -trade_micros)),
    }
    periods = (
        trades.filter(is_positive("price"))
        .groupBy("symbol", window_index("trade_timestamp", period_seconds))
        .agg(*(expr.alias(name) for name, expr in point_aggs.items()))
    )
    points = periods.withColumn("point", explode(array_distinct(array(*point_aggs))))
    return points.select(
        "symbol",
        "point.*",
        *((col(name) == col("point")).alias(name) for name in point_aggs),
    )


def resample_prices(trades: DataFrame, period_seconds: int = 5 * MINUTE) -> DataFrame:
    """Resample prices to fixed intervals between each day's first and last trade, forward-filling gaps."""
    slot = window_index("period_start", period_seconds)
    day_spec = Window.partitionBy("symbol", utc_date("period_start")).orderBy(
        "period_start"
    )
    last_fill_slot = coalesce(lead(slot).over(day_spec) - 1, slot)
    slots = (
        compute_closes(trades, period_seconds)
        .withColumn("last_covered", last_fill_slot)
        .withColumn("slot", explode(sequence(slot, "last_covered")))
    )
    return slots.select(
        "symbol",
        timestamp_seconds(col("slot") * period_seconds).alias("slot_start"),
        when(col("slot") == slot, col("trade_count")).otherwise(0).alias("trade_count"),
        col("close_price").alias("price"),
        col("closed_at").alias("price_at"),
    )
