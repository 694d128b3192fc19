"""Price series and market reports for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import (
    averages,
    bars,
    clipping,
    correlations,
    markets,
    prices,
    signals,
)
from tickflow.plans.runs import LEADING_SYMBOL, Run
from tickflow.sources.dataset import Dataset
from tickflow.workspace import write_and_reload

MAIN_QUOTE_ASSET = "NUMR"


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one-minute, five-minute, hourly and daily candles to a table and return it."""
    candles_df = bars.build_candles(Dataset(spark, data_dir).read("stored_trades"))
    return write_and_reload(
        candles_df, Run.new(spark, "candles").path("candles"), "width_seconds"
    )


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's trades to a few points per hour that preserve the chart's shape."""
    return bars.downsample_for_chart(Dataset(spark, data_dir).read("stored_trades"))


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to five-minute intervals, forward-filling intervals with no trades."""
    return bars.resample_prices(Dataset(spark, data_dir).read("stored_trades"))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day's cumulative volume and volume-weighted average price (VWAP) at each trade."""
    return prices.compute_running_vwap(Dataset(spark, data_dir).read("stored_trades"))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and hour."""
    return prices.compute_twap(Dataset(spark, data_dir).read("stored_trades"))


def trailing_average_15s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 15-second average of price times volume at each raw trade."""
    return averages.compute_trailing_averages(
        Dataset(spark, data_dir).read("trade_log")
    )


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each symbol's one-minute closes."""
    return prices.compute_emas(
        Dataset(spark, data_dir).read("stored_trades"), ema_fast=12, ema_slow=26
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its minute-to-minute returns."""
    return prices.compute_realized_volatility(
        Dataset(spark, data_dir).read("stored_trades")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, its largest peak-to-trough price decline."""
    return prices.compute_max_drawdown(Dataset(spark, data_dir).read("stored_trades"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bad ticks: trades priced more than five percent from the median of the surrounding trades."""
    return prices.find_price_spikes(Dataset(spark, data_dir).read("stored_trades"))


def clipped_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean price per symbol after sigma clipping until no outliers remain."""
    return clipping.sigma_clip_prices(Dataset(spark, data_dir).read("stored_trades"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five symbols with the largest price move in each hour."""
    return markets.rank_top_movers(Dataset(spark, data_dir).read("stored_trades"))


def cross_venue_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute price spreads across venues for each asset pair."""
    dataset = Dataset(spark, data_dir)
    return markets.compute_cross_venue_spreads(
        dataset.read("stored_trades"), dataset.read("instruments")
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily trade counts, turnover and market share by quote asset, venue and symbol."""
    dataset = Dataset(spark, data_dir)
    return markets.roll_up_turnover(
        dataset.read("stored_trades"), dataset.read("instruments")
    )


def condition_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored trade counts and volume by symbol and condition code."""
    return markets.count_condition_codes(Dataset(spark, data_dir).read("stored_trades"))


def conversion_rates(
    spark: SparkSession, data_dir: str, target: str = MAIN_QUOTE_ASSET
) -> DataFrame:
    """Compute each asset's daily conversion rate to ``target`` by chaining traded pairs."""
    dataset = Dataset(spark, data_dir)
    return markets.compute_conversion_rates(
        dataset.read("stored_trades"), dataset.read("instruments"), target
    )


def return_correlations(
    spark: SparkSession, data_dir: str, min_hours: int = 5
) -> DataFrame:
    """Compute the correlation matrix of the symbols' hourly returns, as one row per pair."""
    return_series = correlations.build_return_series(
        Dataset(spark, data_dir).read("stored_trades")
    )
    return correlations.compute_correlations(return_series, min_hours)


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are linked by correlation, directly or transitively."""
    return correlations.group_correlated_symbols(
        Dataset(spark, data_dir).read("stored_trades")
    )


def symbol_betas(
    spark: SparkSession, data_dir: str, leader: str = LEADING_SYMBOL
) -> DataFrame:
    """Estimate each symbol's beta against the hourly returns of the benchmark symbol ``leader``."""
    return correlations.compute_betas(
        Dataset(spark, data_dir).read("stored_trades"), leader
    )


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate buy and sell volume per symbol and minute using the tick rule."""
    return signals.compute_order_flow(Dataset(spark, data_dir).read("stored_trades"))


def backtest_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a breakout strategy on the stored trades and return each position with its performance."""
    return signals.find_breakout_positions(
        Dataset(spark, data_dir).read("stored_trades")
    )
