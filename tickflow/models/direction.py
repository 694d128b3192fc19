"""Estimate the probability that a symbol's next trade is at a higher price."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    log,
    log1p,
    signum,
    unix_seconds,
    when,
)

from tickflow.models.linear import Forecaster
from tickflow.operators.ordered import slice_by_trade_time
from tickflow.operators.prices import select_ticks

# An absolute log return above this is likely a bad tick that reverts on the next trade.
_LARGE_MOVE = 0.05


def examples(stored: DataFrame) -> DataFrame:
    """Build features for each trade from the two price moves leading up to it.

    The label is 1 if the next price is higher, and null for a symbol's last trade.
    """

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "price_before": lag("price").over(window),
            "price_two_before": lag("price", 2).over(window),
            "time_before": lag("trade_timestamp").over(window),
            "next_price": lead("price").over(window),
            "settled_at": lead("trade_timestamp").over(window),
        }

    def log_return(start_col: str, end_col: str) -> Column:
        return coalesce(log(end_col) - log(start_col), lit(0.0))

    trades = select_ticks(stored)
    last_return = log_return("price_before", "price")
    gap_seconds = unix_seconds("trade_timestamp") - unix_seconds("time_before")
    return (
        slice_by_trade_time(trades)
        .neighbours(trades, ["symbol"], 2, build_lag_lead_columns)
        .select(
            "symbol",
            col("trade_timestamp").alias("made_at"),
            "settled_at",
            (col("next_price") > col("price")).cast("double").alias("label"),
            signum(last_return).alias("last_direction"),
            signum(log_return("price_two_before", "price_before")).alias(
                "direction_before"
            ),
            (last_return == 0).cast("double").alias("unchanged"),
            when(F.abs(last_return) > _LARGE_MOVE, signum(last_return))
            .otherwise(0.0)
            .alias("jump"),
            log1p(coalesce(gap_seconds, lit(0))).alias("pause"),
        )
    )


DIRECTION_FORECASTER = Forecaster(
    examples,
    features=("last_direction", "direction_before", "unchanged", "jump", "pause"),
    bounds=(0.01, 0.99),
    untrained=0.5,
)


def predict_direction(stored: DataFrame, split_time: datetime, path: str) -> DataFrame:
    """Train on trades before ``split_time`` and predict the uptick probability for each trade at or after it."""
    return DIRECTION_FORECASTER.backtest(stored, split_time, path).select(
        "symbol",
        col("made_at").alias("trade_timestamp"),
        (col("label") == 1).alias("went_up"),
        col("estimate").alias("up_probability"),
    )
