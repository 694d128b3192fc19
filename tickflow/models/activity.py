"""Forecast each active symbol's trade count for the next 15 minutes."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expm1,
    lit,
    log1p,
    pmod,
    timestamp_micros,
    unix_seconds,
)

from tickflow.functions.times import DAY, HOUR, MICROS_PER_SECOND, MINUTE, window_index
from tickflow.models.linear import Forecaster

SLOT_SECONDS = 15 * MINUTE
_CLOSING_SECONDS = 3 * MINUTE


def examples(stored: DataFrame) -> DataFrame:
    """Build features per symbol and non-empty time slot, using only data available at the end of the slot.

    The label is ``log1p`` of the trade count in the immediately following slot.
    """
    seconds_left = SLOT_SECONDS - pmod(
        unix_seconds("trade_timestamp"), lit(SLOT_SECONDS)
    )
    slot_stats = stored.groupBy(
        "symbol", window_index("trade_timestamp", SLOT_SECONDS).alias("slot")
    ).agg(
        count("*").alias("trade_count"),
        count_if(seconds_left <= _CLOSING_SECONDS).alias("closing_count"),
        F.min(seconds_left).alias("idle_seconds"),
    )
    market_stats = slot_stats.groupBy("slot").agg(
        log1p(F.sum("trade_count")).alias("market_now"),
        log1p(F.sum("closing_count")).alias("market_closing"),
    )

    def count_trades_between(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("symbol")
            .orderBy("slot")
            .rangeBetween(start_offset, end_offset)
        )
        return coalesce(F.sum("trade_count").over(window), lit(0))

    start_micros = col("slot") * SLOT_SECONDS * MICROS_PER_SECOND
    return slot_stats.join(market_stats, "slot").withColumns(
        {
            "now": log1p("trade_count"),
            "closing": log1p("closing_count"),
            "idle": log1p("idle_seconds"),
            "slot_before": log1p(count_trades_between(-1, -1)),
            "hour_before": log1p(count_trades_between(-HOUR // SLOT_SECONDS, -1)),
            "day_before": log1p(count_trades_between(-DAY // SLOT_SECONDS, -1)),
            "next_count": count_trades_between(1, 1),
            "label": log1p(count_trades_between(1, 1)),
            "made_at": timestamp_micros(start_micros),
            "settled_at": timestamp_micros(
                start_micros + 2 * SLOT_SECONDS * MICROS_PER_SECOND - 1
            ),
        }
    )


ACTIVITY_FORECASTER = Forecaster(
    examples,
    features=(
        "now",
        "closing",
        "idle",
        "slot_before",
        "hour_before",
        "day_before",
        "market_now",
        "market_closing",
    ),
    bounds=(0.0, math.log(2**63)),
    untrained=0.0,
)


def forecast_activity(stored: DataFrame, split_time: datetime, path: str) -> DataFrame:
    """Train on slots before ``split_time`` and forecast the next trade count for each slot at or after it."""
    return ACTIVITY_FORECASTER.backtest(stored, split_time, path).select(
        "symbol",
        col("made_at").alias("slot_start"),
        "trade_count",
        "next_count",
        expm1("estimate").alias("predicted_count"),
    )
