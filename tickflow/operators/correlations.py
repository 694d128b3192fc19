"""Correlations and betas between symbols' hourly returns."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    size,
    struct,
    when,
)

from tickflow.functions.times import HOUR, window_index
from tickflow.operators.bars import compute_closes
from tickflow.operators.components import connected_components
from tickflow.workspace import materialize

_PAIR_SCHEMA = (
    "symbol_a string, symbol_b string, shared_hours bigint, correlation double"
)


def compute_hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute each symbol's log return since its previous hourly close, ``hours_back`` hours earlier.

    Both columns are null for a symbol's first hour.
    """
    symbol_spec = Window.partitionBy("symbol").orderBy("hour")
    hourly_closes = compute_closes(trades, HOUR).withColumn(
        "hour", window_index("period_start", HOUR)
    )
    return hourly_closes.select(
        "symbol",
        "hour",
        log(col("close_price") / lag("close_price").over(symbol_spec)).alias(
            "log_return"
        ),
        (col("hour") - lag("hour").over(symbol_spec)).alias("hours_back"),
    )


def build_return_series(trades: DataFrame) -> DataFrame:
    """Return one row per symbol with parallel arrays of its non-null ``returns`` and their ``hours``."""
    point = when(isnotnull("log_return"), struct("hour", "log_return"))
    series = (
        compute_hourly_returns(trades)
        .groupBy("symbol")
        .agg(collect_list(point).alias("points"))
    )
    hours = col("points.hour")
    returns = col("points.log_return")
    return materialize(
        series.select("symbol", hours.alias("hours"), returns.alias("returns"))
    )


def compute_correlations(
    series: DataFrame,
    min_hours: int,
    min_correlation: float | None = None,
    block_size: int = 128,
) -> DataFrame:
    """Compute pairwise return correlations over overlapping hours, requiring at least ``min_hours`` of overlap.

    Symbols are hashed into blocks, and a task computes one tile of the correlation matrix from two blocks.
    This avoids shuffling a row per pair and hour. Pairs below ``min_correlation`` are filtered out within the task.
    """
    series = series.where(size("hours") >= min_hours)
    num_blocks = max(1, math.ceil(series.count() / block_size))
    tiled = (
        series.withColumn("block", pmod(F.hash("symbol"), lit(num_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"row": least("block", "partner"), "column": greatest("block", "partner")}
        )
    )

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate_tile(tile, min_hours)
        return (
            pairs
            if min_correlation is None
            else pairs[pairs["correlation"] >= min_correlation]
        )

    num_tasks = min(
        num_blocks * (num_blocks + 1) // 2,
        series.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        tiled.repartition(num_tasks, "row", "column")
        .groupBy("row", "column")
        .applyInPandas(correlate, _PAIR_SCHEMA)
    )


def group_correlated_symbols(
    trades: DataFrame, min_hours: int = 12, min_correlation: float = 0.8
) -> DataFrame:
    """Group symbols into connected components, using strongly correlated pairs as edges.

    Each group is labelled with its minimum symbol. A symbol with no edges forms its own group.
    """
    series = build_return_series(trades)
    edges = materialize(
        compute_correlations(series, min_hours, min_correlation).select(
            "symbol_a", "symbol_b"
        )
    )
    endpoints = edges.select(explode(array(*edges.columns)).alias("symbol"))
    members = (
        series.select("symbol")
        .join(
            endpoints.groupBy("symbol").agg(count("*").alias("link_count")),
            "symbol",
            "left",
        )
        .join(
            connected_components(edges).toDF("symbol", "group_symbol"), "symbol", "left"
        )
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
        .fillna({"link_count": 0})
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size", "link_count"
    )


def compute_betas(
    trades: DataFrame, benchmark_symbol: str, min_hours: int = 3
) -> DataFrame:
    """Regress each symbol's one-hour returns on those of ``benchmark_symbol`` using ordinary least squares."""

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    is_benchmark = col("symbol") == benchmark_symbol
    symbol_returns = compute_hourly_returns(trades.where(~is_benchmark)).where(
        "hours_back = 1"
    )
    benchmark_returns = compute_hourly_returns(trades.where(is_benchmark)).where(
        "hours_back = 1"
    )
    aligned_returns = symbol_returns.join(
        benchmark_returns.select("hour", col("log_return").alias("lead")), "hour"
    )
    regressions = aligned_returns.groupBy("symbol").agg(
        count("*").alias("shared_hours"),
        regr_slope("log_return", "lead").alias("beta"),
        regr_intercept("log_return", "lead").alias("alpha"),
        when(has_variance("log_return"), regr_r2("log_return", "lead")).alias(
            "r_squared"
        ),
        has_variance("lead").alias("has_line"),
    )
    return regressions.where(col("has_line") & (col("shared_hours") >= min_hours)).drop(
        "has_line"
    )


def _correlate_tile(tile: pd.DataFrame, min_hours: int) -> pd.DataFrame:
    """Compute pairwise correlations between two blocks of symbols, or within one block for a diagonal tile."""
    tile = tile.sort_values("symbol")
    hours = np.unique(np.concatenate(tile["hours"].to_list()))
    returns = np.full((len(tile), len(hours)), np.nan)
    for row, symbol_hours, symbol_returns in zip(
        returns, tile["hours"], tile["returns"]
    ):
        row[np.searchsorted(hours, symbol_hours)] = symbol_returns

    has_return = (~np.isnan(returns)).astype(np.float64)
    overlap_counts = (has_return @ has_return.T).astype(np.int64)
    in_tile = tile["partner"].to_numpy()[:, None] == tile["block"].to_numpy()
    pair_mask = np.triu(in_tile & (overlap_counts >= min_hours), 1)
    correlations = [
        _pearson(row, returns[row_mask]) for row, row_mask in zip(returns, pair_mask)
    ]
    row_idx, col_idx = np.nonzero(pair_mask)
    symbols = tile["symbol"].to_numpy()
    return pd.DataFrame(
        {
            "symbol_a": symbols[row_idx],
            "symbol_b": symbols[col_idx],
            "shared_hours": overlap_counts[pair_mask],
            "correlation": np.concatenate(correlations),
        }
    )


def _pearson(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate ``series`` with each row of ``others`` over their non-NaN overlap; NaN if either is constant there."""
    overlap = ~np.isnan(series) & ~np.isnan(others)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the first overlapping value so a constant series becomes exactly zero, with no rounding error.
        first = np.take_along_axis(values, overlap.argmax(axis=1)[:, None], axis=1)
        shifted = np.where(overlap, values - first, 0.0)
        return np.where(
            overlap, shifted - shifted.mean(axis=1, where=overlap, keepdims=True), 0.0
        )

    x = demean(np.broadcast_to(series, others.shape))
    y = demean(others)
    with np.errstate(invalid="ignore"):
        correlations = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return np.clip(correlations, -1.0, 1.0)
