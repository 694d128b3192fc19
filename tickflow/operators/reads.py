"""Queries that the trades table layout is optimized for."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    struct,
    translate,
    unix_micros,
)

from tickflow.functions.numbers import is_positive
from tickflow.operators.joins import join_hot_keys
from tickflow.operators.ordered import Slices, top_per_key, with_recency
from tickflow.workspace import materialize

_TRADE_COLUMNS = ("uuid", "trade_timestamp", "price", "volume", "trade_conditions")
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def get_latest_trades(stored: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` trades per symbol, ranked by ``recency`` (1 is the latest)."""
    latest_trades = top_per_key(
        stored, ["symbol"], [desc("trade_timestamp")], count, "recency"
    )
    return latest_trades.select("symbol", "recency", *_TRADE_COLUMNS)


def get_trades_in_range(
    stored: DataFrame, symbol: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one symbol's trades in the time range ``[start, end)``, ranked by ``recency``."""
    trade_time = col("trade_timestamp")
    trades = stored.filter(
        (col("symbol") == symbol) & (trade_time >= start) & (trade_time < end)
    )
    return with_recency(trades, "trade_timestamp").select("recency", *_TRADE_COLUMNS)


def get_symbol_averages(averages: DataFrame, symbol: str) -> DataFrame:
    """Return one symbol's rows from the averages table, ranked by ``recency``."""
    ranked = with_recency(averages.filter(col("symbol") == symbol), "window_start")
    return ranked.select("recency", "window_start", "price_volume_multiply")


def trades_by_id(lookups: DataFrame, stored: DataFrame) -> DataFrame:
    """Look up trades by case-insensitive ``uuid``, returning one row per lookup.

    A semi join first filters the table to the distinct requested ids. A direct outer join from
    the lookups would shuffle the whole table, even for a small number of lookups.
    """
    normalized_lookups = lookups.select(
        "lookup_id", translate("uuid", _ASCII_UPPER, _ASCII_UPPER.lower()).alias("uuid")
    )
    matched_trades = stored.join(
        normalized_lookups.select("uuid").distinct(), "uuid", "left_semi"
    )
    return join_hot_keys(normalized_lookups, matched_trades, ["uuid"], "left").select(
        "lookup_id",
        isnotnull("symbol").alias("found"),
        "symbol",
        "trade_timestamp",
        "price",
        "volume",
    )


def prices_as_of(lookups: DataFrame, stored: DataFrame) -> DataFrame:
    """Look up the last price of a ``symbol`` at or before ``to_time``, returning one row per lookup.

    The as-of join unions the distinct lookup times with the trades and forward-fills the last
    trade, so the cost scales with the sum of lookups and trades rather than their product.
    """
    trades = stored.filter(is_positive("price")).select(
        "symbol",
        col("trade_timestamp").alias("to_time"),
        lit(0).alias("is_moment"),
        struct("trade_timestamp", "uuid", "price").alias("trade"),
    )
    lookup_times = lookups.select(
        "symbol", "to_time", lit(1).alias("is_moment")
    ).dropna()
    timeline = materialize(
        trades.unionByName(lookup_times.distinct(), allowMissingColumns=True)
    )
    slices = Slices.of(timeline, unix_micros("to_time"), "is_moment")
    as_of_trades = slices.running(timeline, ["symbol"], trade=(F.max, "trade")).filter(
        "is_moment = 1"
    )
    lookup_keys = lookups.select("lookup_id", "symbol", "to_time")
    return lookup_keys.join(as_of_trades, ["symbol", "to_time"], "left").select(
        "lookup_id", "trade.uuid", "trade.trade_timestamp", "trade.price"
    )
