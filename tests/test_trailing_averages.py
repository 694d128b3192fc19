"""Tests that trailing averages use a single shuffle and split skewed data across tasks."""

import math
import re

import pytest
from pyspark.sql.functions import lit

from tests.support.tables import (
    START_MS,
    assert_same_rows,
    collect_column,
    make_df,
    explain_plan,
)
from tickflow.operators.averages import compute_trailing_averages
from tickflow.operators.ordered import SLICE_ROWS_SETTING
from tickflow.plans import analytics
from tickflow.session import temporary_settings
from tickflow.workspace import materialize


def make_trade(seq, offset_ms, price=1.0, symbol="A"):
    return dict(
        seq=seq, symbol=symbol, price=price, volume=2.0, trade_ms=START_MS + offset_ms
    )


def expected_means(trades, window_ms):
    for trade in trades:
        same_symbol = (other for other in trades if other["symbol"] == trade["symbol"])
        values = [
            t["price"] * t["volume"]
            for t in same_symbol
            if 0 <= trade["trade_ms"] - t["trade_ms"] < window_ms
        ]
        key_fields = {name: trade[name] for name in ("seq", "symbol", "trade_ms")}
        yield dict(
            key_fields,
            trade_count=len(values),
            price_volume_multiply=math.fsum(values) / len(values),
        )


def test_trades_are_shuffled_once(spark, sample_data):
    plan = explain_plan(analytics.trailing_average_15s(spark, sample_data))
    assert re.findall(r"\(\d+\) (Exchange|Sort)\b", plan) == [
        "Exchange",
        "Sort",
        "Sort",
    ]


@pytest.mark.parametrize(("seconds", "slice_rows"), [(15, 1000), (15, 20), (7, 20)])
def test_windows_span_bucket_boundaries_with_and_without_skew(
    spark, seconds, slice_rows
):
    window_ms = seconds * 1000
    offsets_ms = [
        bucket * window_ms + delta
        for bucket in range(-9, 10)
        for delta in (-1, 0, 0, 1)
    ]
    valid_trades = [
        make_trade(seq, ms, price=seq - 20.5) for seq, ms in enumerate(offsets_ms)
    ]
    valid_trades += [
        make_trade(None, 0),
        make_trade(1, 0, price=9.0),
        make_trade(100, -START_MS),
    ]
    valid_trades += [
        make_trade(101, -1, symbol="a"),
        make_trade(102, window_ms - 2, symbol="a"),
        make_trade(103, 0, symbol=""),
    ]
    invalid_fields = [
        {"symbol": None},
        {"price": None},
        {"volume": math.nan},
        {"trade_ms": None},
        {"trade_ms": 2**63 - 1},
    ]
    invalid_trades = [
        make_trade(seq, 0) | override
        for seq, override in enumerate(invalid_fields, start=200)
    ]
    with temporary_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        averages_df = compute_trailing_averages(
            make_df(
                spark, "trade_log", valid_trades + valid_trades[::3] + invalid_trades
            ),
            seconds,
        )
    assert_same_rows(averages_df, expected_means(valid_trades, window_ms))


def test_large_offsetting_trades_in_same_millisecond_preserve_precision(spark):
    trades = [
        make_trade(1, 0, 6.0),
        make_trade(2, 1, 1e30),
        make_trade(3, 1, -1e30),
        make_trade(4, 2, 2.0),
        make_trade(5, 15_000, 4.0),
    ]
    averages_df = compute_trailing_averages(make_df(spark, "trade_log", trades))
    assert collect_column(averages_df, "price_volume_multiply", "seq") == [
        12.0,
        4.0,
        4.0,
        4.0,
        3.0,
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10k", "-1"])
def test_skewed_timestamp_is_split_across_tasks(spark, broadcast_bytes):
    constant_columns = {
        name: lit(value) for name, value in make_trade(0, 0).items() if name != "seq"
    }
    trades_df = materialize(
        spark.range(50_000, numPartitions=8).toDF("seq").withColumns(constant_columns)
    )
    skew_settings = {
        SLICE_ROWS_SETTING: "10000",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_settings):
        averages_df = compute_trailing_averages(trades_df)
        assert collect_column(averages_df, "trade_count", "seq") == [50_000] * 50_000
        assert "SortMergeJoin(skew=true) Inner" in explain_plan(averages_df)
