"""Cleansing of raw trades: normalize symbols and correct timestamp units where possible."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    timestamp_millis,
    translate,
    trim,
    try_multiply,
    unix_micros,
    when,
)

from tickflow.functions.columns import null_as_false
from tickflow.functions.times import DAY, MICROS_PER_SECOND
from tickflow.operators.trades import has_turnover

USABLE_OUTCOMES = ("clean", "mended")


def curate(
    trade_log: DataFrame, instruments: DataFrame, tolerance_seconds: int = 7 * DAY
) -> DataFrame:
    """Deduplicate raw trades and add ``listed_symbol``, ``venue``, ``trade_timestamp`` and ``outcome``.

    Symbols with no exact match in ``instruments`` fall back to their trimmed, uppercased form. The
    epoch time is tried as milliseconds, seconds, microseconds and nanoseconds, in that order, and the
    first result within the tolerance of ``received_at`` is used.
    """
    normalized_symbol = translate(
        trim("symbol"), string.ascii_lowercase, string.ascii_uppercase
    )
    trades = trade_log.dropDuplicates(["seq"])
    for match_col, join_key in (
        ("exact", col("symbol")),
        ("tidied", normalized_symbol),
    ):
        listings = instruments.select(struct("symbol", "venue").alias(match_col))
        trades = trades.join(listings, join_key == col(match_col)["symbol"], "left")

    raw_ts = col("trade_ms")
    received_us = unix_micros("received_at")
    tolerance_us = tolerance_seconds * MICROS_PER_SECOND
    min_ms = -_floor_divide(tolerance_us - received_us, 1000)
    max_ms = _floor_divide(received_us + tolerance_us, 1000)
    candidates = (
        raw_ts,
        try_multiply(raw_ts, lit(1000)),
        _floor_divide(raw_ts, 1000),
        _floor_divide(raw_ts, MICROS_PER_SECOND),
    )
    trade_ts = timestamp_millis(
        coalesce(*(when(ms.between(min_ms, max_ms), ms) for ms in candidates))
    )
    listing = coalesce("exact", "tidied")
    outcome = (
        when(listing.isNull(), "unknown_symbol")
        .when(trade_ts.isNull(), "bad_time")
        .when(~null_as_false(has_turnover()), "bad_value")
        .when(isnull("exact") | ~raw_ts.between(min_ms, max_ms), "mended")
        .otherwise("clean")
    )
    new_cols = {
        "listed_symbol": listing["symbol"],
        "venue": listing["venue"],
        "trade_timestamp": trade_ts,
        "outcome": outcome,
    }
    return trades.withColumns(new_cols).drop("exact", "tidied")


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )
