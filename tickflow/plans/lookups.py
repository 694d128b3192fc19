"""Lookup queries for dashboards."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickflow.operators import ranges, reads, subscriptions
from tickflow.plans.runs import LEADING_SYMBOL, Run
from tickflow.sources.dataset import Dataset
from tickflow.tables.maintenance import refresh_averages
from tickflow.tables.market import averages_table

RANGE_START = datetime(2025, 3, 3, 12, tzinfo=UTC)
RANGE_END = datetime(2025, 3, 5, tzinfo=UTC)


def latest_trades(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest trades for each symbol; the top-ranked trade gives its last price."""
    return reads.get_latest_trades(
        Dataset(spark, data_dir).read("stored_trades"), count
    )


def symbol_time_range(
    spark: SparkSession,
    data_dir: str,
    symbol: str = LEADING_SYMBOL,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Return one symbol's trades in a time range, ranked newest first."""
    return reads.get_trades_in_range(
        Dataset(spark, data_dir).read("stored_trades"), symbol, start, end
    )


def averages_by_symbol(
    spark: SparkSession, data_dir: str, symbol: str = LEADING_SYMBOL
) -> DataFrame:
    """Populate the averages table for all symbols and return one symbol's rows, ranked newest first."""
    table = averages_table(Run.new(spark, "averages_by_symbol").path("averages"))
    refresh_averages(table, Dataset(spark, data_dir).read("trade_log"))
    return reads.get_symbol_averages(table.read(spark), symbol)


def trades_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested trade by ID."""
    dataset = Dataset(spark, data_dir)
    return reads.trades_by_id(
        _read_lookups(dataset, "by_id"), dataset.read("stored_trades")
    )


def prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested symbol's last price as of the requested timestamp."""
    dataset = Dataset(spark, data_dir)
    return reads.prices_as_of(
        _read_lookups(dataset, "as_of"), dataset.read("stored_trades")
    )


def range_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade count, volume and price range for each requested symbol and time range."""
    dataset = Dataset(spark, data_dir)
    return ranges.range_summaries(
        _read_lookups(dataset, "time_range"), dataset.read("stored_trades")
    )


def filter_startup_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated raw trades for the symbols subscribed to at the start of every connection."""
    dataset = Dataset(spark, data_dir)
    startup_symbols = subscriptions.get_startup_symbols(dataset.read("subscriptions"))
    filtered_trades = subscriptions.filter_subscribed_symbols(
        dataset.read("trade_log"), startup_symbols
    )
    return filtered_trades.select(
        "seq", "symbol", "price", "volume", "trade_ms"
    ).dropDuplicates(["seq", "symbol"])


def _read_lookups(data: Dataset, kind: str) -> DataFrame:
    return data.read("trade_lookups").filter(col("kind") == kind)
