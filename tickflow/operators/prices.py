"""Per-symbol price analytics: VWAP, TWAP, drawdown, spikes, volatility and moving averages."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    first,
    get,
    lag,
    lead,
    least,
    log,
    max_by,
    min_by,
    row_number,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickflow.functions.columns import evaluate_once
from tickflow.functions.numbers import is_positive
from tickflow.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    add_seconds,
    utc_date,
)
from tickflow.operators.bars import compute_closes
from tickflow.operators.ordered import slice_by_trade_time
from tickflow.operators.trades import has_turnover, trade_value
from tickflow.settings import SettingError

_TICK_COLUMNS = ("symbol", "trade_timestamp", "price")
_MIN_SPAN = 3


def select_ticks(stored_trades: DataFrame) -> DataFrame:
    """Return the symbol, timestamp and price of trades with a valid positive price."""
    return stored_trades.filter(is_positive("price")).select(*_TICK_COLUMNS)


def compute_running_vwap(stored_trades: DataFrame) -> DataFrame:
    """Compute each symbol's running volume and volume-weighted average price since midnight UTC."""
    trades = stored_trades.filter(has_turnover()).select(
        *_TICK_COLUMNS, "volume", utc_date("trade_timestamp").alias("trade_date")
    )
    totals = slice_by_trade_time(trades).running(
        trades,
        ["symbol", "trade_date"],
        day_volume=(F.sum, "volume"),
        turnover=(F.sum, trade_value()),
    )
    return totals.select(
        *_TICK_COLUMNS,
        "day_volume",
        (col("turnover") / col("day_volume")).alias("vwap"),
    )


def compute_twap(stored_trades: DataFrame, period_seconds: int = HOUR) -> DataFrame:
    """Compute each symbol's time-weighted average price from a period's first trade to its end.

    Unlike a mean over trades, this is not biased by a burst of trades at one price.
    """
    trades = select_ticks(stored_trades)
    price_intervals = slice_by_trade_time(trades).neighbours(
        trades,
        ["symbol"],
        1,
        lambda window: {"replaced_at": lead("trade_timestamp").over(window)},
    )
    start = floor_time("trade_timestamp", period_seconds)
    duration_micros = micros_between(
        "trade_timestamp", least("replaced_at", add_seconds(start, period_seconds))
    )
    return price_intervals.groupBy("symbol", start.alias("period_start")).agg(
        count("*").alias("trade_count"),
        (F.sum(duration_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
        (F.sum(col("price") * duration_micros) / F.sum(duration_micros)).alias("twap"),
    )


def compute_max_drawdown(stored_trades: DataFrame) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown, breaking ties by earliest trade."""
    trades = select_ticks(stored_trades)
    tiebreaker = (-unix_micros("trade_timestamp")).alias("earliness")
    with_peaks = slice_by_trade_time(trades).running(
        trades, ["symbol"], peak=(F.max, struct("price", tiebreaker))
    )
    drawdown = struct(
        (1 - col("price") / col("peak.price")).alias("drawdown"),
        tiebreaker,
        timestamp_micros(-col("peak.earliness")).alias("peak_at"),
        col("peak.price").alias("peak_price"),
        col("trade_timestamp").alias("trough_at"),
        col("price").alias("trough_price"),
    )
    max_drawdowns = with_peaks.groupBy("symbol").agg(F.max(drawdown).alias("fall"))
    return max_drawdowns.select("symbol", "fall.*").drop("earliness")


def find_price_spikes(
    stored_trades: DataFrame,
    window_radius: int = 10,
    tolerance: float = 0.05,
    min_trades: int = 5,
) -> DataFrame:
    """Return price outliers relative to a rolling median with ``window_radius`` trades on each side."""

    def collect_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "around": collect_list("price").over(
                window.rowsBetween(-window_radius, window_radius)
            )
        }

    trades = select_ticks(stored_trades)
    windowed = slice_by_trade_time(trades).neighbours(
        trades, ["symbol"], window_radius, collect_prices
    )
    window_size = size("around")
    median_low, median_high = (
        get("around", shiftright(n, 1)) for n in (window_size - 1, window_size)
    )
    deviations = (
        windowed.filter(window_size >= min_trades)
        .withColumn("around", evaluate_once(sort_array("around")))
        .select(
            *_TICK_COLUMNS, (median_low / 2 + median_high / 2).alias("median_price")
        )
        .withColumn("deviation", col("price") / col("median_price") - 1)
    )
    return deviations.filter(F.abs("deviation") > tolerance)


def compute_realized_volatility(stored_trades: DataFrame) -> DataFrame:
    """Compute each symbol's daily realized volatility from the log returns between minute closes."""
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("period_start")
    returns = (
        compute_closes(stored_trades, MINUTE)
        .withColumn("trade_date", utc_date("period_start"))
        .withColumn(
            "move", log(col("close_price") / lag("close_price").over(day_window))
        )
    )
    return returns.groupBy("symbol", "trade_date").agg(
        count("move").alias("return_count"),
        sqrt(F.sum(col("move") * col("move"))).alias("volatility"),
        F.max(F.abs("move")).alias("largest_move"),
    )


def compute_emas(stored_trades: DataFrame, **spans: int) -> DataFrame:
    """Compute exponential moving averages of minute closes, e.g. ``compute_emas(trades, ema_fast=12)``.

    A span of ``n`` gives a smoothing factor of ``2 / (n + 1)``, and the first close seeds the EMA.
    The EMA is linear in its seed, so each day is computed independently from zero and the day's
    decayed seed is added afterwards.
    """
    if min(spans.values()) < _MIN_SPAN:
        raise SettingError(f"a span must be at least {_MIN_SPAN} minutes")
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("period_start")
    step = col("step")

    def compute_zero_seeded_ema(decay: float) -> Column:
        # Offset the exponent by half a day to keep the powers well within the range of a double.
        scale = F.pow(decay, step - DAY // MINUTE // 2)
        return (1 - decay) * scale * F.sum(col("close_price") / scale).over(day_window)

    partial_emas = (
        compute_closes(stored_trades, MINUTE)
        .withColumn("trade_date", utc_date("period_start"))
        .withColumn("step", row_number().over(day_window))
        .withColumns(
            {name: compute_zero_seeded_ema(decay) for name, decay in decays.items()}
        )
    )
    ema_columns = (
        (col(name) + F.pow(decay, step) * col(f"{name}_start")).alias(name)
        for name, decay in decays.items()
    )
    return partial_emas.join(
        _compute_daily_ema_seeds(partial_emas, decays), ["symbol", "trade_date"]
    ).select(
        "symbol", col("period_start").alias("minute_start"), "close_price", *ema_columns
    )


def _compute_daily_ema_seeds(
    partial_emas: DataFrame, decays: dict[str, float]
) -> DataFrame:
    """Compute the initial EMA values per symbol and date by folding over summaries of earlier days."""
    daily_summaries = partial_emas.groupBy("symbol", "trade_date").agg(
        min_by("close_price", "step").alias("first_close"),
        F.max("step").alias("steps"),
        *(max_by(name, "step").alias(name) for name in decays),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    prior_days_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    history = daily_summaries.withColumns(
        {
            "earlier": collect_list(struct("steps", *decays)).over(prior_days_window),
            "first_close": first("first_close").over(symbol_window),
        }
    )

    def compute_seed(name: str) -> Column:
        return aggregate(
            "earlier",
            "first_close",
            lambda acc, day: acc * F.pow(decays[name], day.steps) + day[name],
        )

    return history.select(
        "symbol", "trade_date", *(compute_seed(n).alias(f"{n}_start") for n in decays)
    )
