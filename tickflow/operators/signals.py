"""Trading signals derived from price moves: order flow and a breakout strategy backtest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    max_by,
    product,
    row_number,
    struct,
    try_divide,
    when,
)

from tickflow.functions.times import MINUTE, floor_time
from tickflow.operators.ordered import slice_by_trade_time
from tickflow.operators.prices import select_ticks
from tickflow.operators.trades import has_turnover
from tickflow.settings import require_positive
from tickflow.workspace import materialize


def compute_order_flow(stored: DataFrame) -> DataFrame:
    """Aggregate buy and sell activity per symbol and minute, classifying trades with the tick rule.

    A trade is a buy if the latest price change, including its own, was an uptick, and a sell if it
    was a downtick. Trades before a symbol's first price change have no side.
    """
    trades = stored.filter(has_turnover()).select(
        "symbol", "trade_timestamp", "price", "volume"
    )
    slices = slice_by_trade_time(trades)
    price = col("price")
    prev_price = col("previous")
    lagged = materialize(
        slices.neighbours(
            trades, ["symbol"], 1, lambda window: {"previous": lag(price).over(window)}
        )
    )
    price_change = when(
        price != prev_price,
        struct("trade_timestamp", (price > prev_price).alias("upward")),
    )
    classified = slices.running(lagged, ["symbol"], last_change=(F.max, price_change))
    is_buy = col("last_change.upward")
    per_minute = classified.groupBy(
        "symbol", floor_time("trade_timestamp", MINUTE).alias("minute_start")
    ).agg(
        count_if(is_buy).alias("buy_trades"),
        count_if(~is_buy).alias("sell_trades"),
        count_if(is_buy.isNull()).alias("unsided_trades"),
        F.sum(when(is_buy, col("volume")).otherwise(0.0)).alias("buy_volume"),
        F.sum(when(~is_buy, col("volume")).otherwise(0.0)).alias("sell_volume"),
    )
    return per_minute.withColumn(
        "buy_share", try_divide("buy_volume", col("buy_volume") + col("sell_volume"))
    )


def find_breakout_positions(
    stored: DataFrame, entry_bars: int = 20, exit_bars: int = 10
) -> DataFrame:
    """Backtest a breakout strategy and return its positions.

    The strategy buys on a close above the previous ``entry_bars`` closes and sells on a close below
    the previous ``exit_bars`` closes. Bars are minutes with at least one trade, so the windows
    process at most one row per symbol and minute. Orders fill at the next bar's first trade. Open
    positions are valued at the last close.
    """
    require_positive(entry_bars=entry_bars, exit_bars=exit_bars)
    bars = (
        select_ticks(stored)
        .groupBy("symbol", floor_time("trade_timestamp", MINUTE).alias("minute"))
        .agg(
            F.min(struct("trade_timestamp", "price")).alias("first"),
            max_by("price", "trade_timestamp").alias("close"),
        )
    )
    window = Window.partitionBy("symbol").orderBy("minute")
    close = col("close")
    signal = (
        when(row_number().over(window) <= entry_bars, False)
        .when(close > F.max(close).over(window.rowsBetween(-entry_bars, -1)), True)
        .when(close < F.min(close).over(window.rowsBetween(-exit_bars, -1)), False)
    )
    last_close = last(close).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    orders = bars.withColumns(
        {"buys": signal, "fill": lead("first").over(window), "last_close": last_close}
    )
    orders = orders.dropna(subset=["buys", "fill"]).withColumn(
        "holds", lag("buys", 1, False).over(window)
    )
    position_changes = orders.filter(col("buys") != col("holds")).withColumn(
        "exit", lead("fill").over(window)
    )
    growth = coalesce("exit.price", "last_close") / col("fill.price")
    return position_changes.filter("buys").select(
        "symbol",
        col("fill.trade_timestamp").alias("entry_at"),
        col("fill.price").alias("entry_price"),
        col("exit.trade_timestamp").alias("exit_at"),
        col("exit.price").alias("exit_price"),
        growth.alias("growth"),
        product(growth).over(window).alias("equity"),
    )
