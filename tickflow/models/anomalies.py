"""Detect anomalous trades using per-symbol profiles of price move, size and pace."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    struct,
    unix_millis,
    var_pop,
    when,
)

from tickflow.functions.columns import null_as_false
from tickflow.operators.ordered import Slices
from tickflow.operators.trades import has_key, has_turnover

LOOKBACK = 2
ALERT_DEVIATIONS = 6.0

# Trade features and the minimum standard deviation used for each.
_MIN_SPREAD = {"move": 1e-4, "size": 0.1, "pace": 0.1}
# Clip moves to this magnitude during training so that bad ticks do not distort the profile.
_MAX_NORMAL_MOVE = 0.02
# Weight, in trades, of the market-wide prior that each symbol's variance is shrunk towards.
_PRIOR_TRADES = 5


def is_scorable() -> Column:
    """True for a trade with a symbol, a time, and a positive price and volume."""
    return null_as_false(has_key() & has_turnover())


def fit_profiles(stored: DataFrame) -> DataFrame:
    """Compute the mean and variance of each feature per symbol.

    The row with a null symbol is the market-wide profile, used as the fallback for unknown symbols.
    """
    trades = stored.select(
        "symbol", "price", "volume", unix_millis("trade_timestamp").alias("trade_ms")
    )
    features = _with_features(
        trades.filter(is_scorable()), Slices.of(trades, "trade_ms")
    )
    clipped_move = signum("move") * least(F.abs("move"), lit(_MAX_NORMAL_MOVE))
    moments = (
        struct(
            count(name).alias("trades"),
            avg(name).alias("centre"),
            var_pop(name).alias("variance"),
        ).alias(name)
        for name in _MIN_SPREAD
    )
    return features.withColumn("move", clipped_move).rollup("symbol").agg(*moments)


def save_profiles(stored: DataFrame, path: str) -> None:
    """Fit the profiles and write them as Parquet to a new directory."""
    fit_profiles(stored).write.parquet(path)


def load_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read saved profiles."""
    moments_type = "struct<trades: bigint, centre: double, variance: double>"
    columns_ddl = ", ".join(f"{name} {moments_type}" for name in _MIN_SPREAD)
    return spark.read.schema(f"symbol string, {columns_ddl}").parquet(path)


def score(
    trades: DataFrame, profiles: DataFrame, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate typed trades and score each against its symbol's profile and preceding trades.

    ``move_z``, ``size_z`` and ``pace_z`` are z-scores, and ``reason`` names the one with the largest
    magnitude. ``anomaly_score`` maps that magnitude to [0, 1], where 0.5 corresponds to
    :data:`ALERT_DEVIATIONS` and is the threshold for ``is_anomaly``. An ``invalid`` trade scores 1.
    """
    symbol_profiles = profiles.select("symbol", struct(*_MIN_SPREAD).alias("own"))
    market_profile = symbol_profiles.filter(isnull("symbol")).select("own").scalar()
    z_scores = {f"{name}_z": _z_score(name) for name in _MIN_SPREAD}
    top_feature = greatest(
        *(
            struct(F.abs(f"{name}_z").alias("distance"), lit(name).alias("measure"))
            for name in _MIN_SPREAD
        )
    )
    max_abs_z = coalesce(top_feature.distance, lit(0.0))
    scorable = trades.filter(is_scorable())
    scored = (
        _with_features(scorable.distinct(), Slices.of(scorable, *order_by))
        .join(symbol_profiles, "symbol", "left")
        .withColumn("market", market_profile)
        .withColumns(z_scores)
        .select(
            *trades.columns,
            *z_scores,
            (max_abs_z / (max_abs_z + ALERT_DEVIATIONS)).alias("anomaly_score"),
            top_feature.measure.alias("reason"),
        )
    )
    invalid = trades.filter(~is_scorable()).distinct()
    invalid = invalid.withColumns({"anomaly_score": lit(1.0), "reason": lit("invalid")})
    combined = scored.unionByName(invalid, allowMissingColumns=True)
    return combined.withColumn("is_anomaly", col("anomaly_score") >= 0.5)


def get_recent_trades(
    trades: DataFrame, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Collect each symbol's latest trades into ``recent``, as the lookback for scoring subsequent trades."""
    recency_window = Window.partitionBy("symbol").orderBy(*map(desc, order_by))
    ranked = trades.filter(is_scorable()).withColumn(
        "age", dense_rank().over(recency_window)
    )
    recent = collect_set(struct("seq", "price", "volume", "trade_ms")).alias("recent")
    return ranked.filter(col("age") <= LOOKBACK).groupBy("symbol").agg(recent)


def _with_features(trades: DataFrame, slices: Slices) -> DataFrame:
    """Add the log return, log volume and log time since the previous trade.

    The return is measured from the closer of the last two prices, so that a valid trade following a
    bad tick is not flagged as well.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "last_price": lag("price").over(window),
            "older_price": lag("price", LOOKBACK).over(window),
            "last_ms": lag("trade_ms").over(window),
        }

    return_vs_last, return_vs_older = (
        log("price") - log(name) for name in ("last_price", "older_price")
    )
    return slices.neighbours(trades, ["symbol"], LOOKBACK, build_lag_columns).select(
        *trades.columns,
        when(F.abs(return_vs_older) < F.abs(return_vs_last), return_vs_older)
        .otherwise(return_vs_last)
        .alias("move"),
        log("volume").alias("size"),
        log1p(F.abs(col("trade_ms") - col("last_ms"))).alias("pace"),
    )


def _z_score(feature: str) -> Column:
    stats = col("own")[feature]
    market_stats = col("market")[feature]
    shrunk_variance = (
        stats.variance * stats.trades + market_stats.variance * _PRIOR_TRADES
    ) / (stats.trades + _PRIOR_TRADES)
    stddev = greatest(
        sqrt(coalesce(shrunk_variance, market_stats.variance)),
        lit(_MIN_SPREAD[feature]),
    )
    return (col(feature) - coalesce(stats.centre, market_stats.centre)) / stddev
