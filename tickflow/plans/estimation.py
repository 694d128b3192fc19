"""Queries for approximate aggregations, sampling and machine learning models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.models import activity, anomalies, direction, liquidity
from tickflow.operators import estimates
from tickflow.plans.runs import Run
from tickflow.sources.dataset import Dataset
from tickflow.streaming.arrival import run_in_order
from tickflow.streaming.sequential import scores_table, start_anomaly_scores
from tickflow.workspace import write_and_reload

TRAINED_UNTIL = datetime(2025, 3, 5, tzinfo=UTC)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trade value for each symbol."""
    return estimates.estimate_trade_size_quantiles(
        Dataset(spark, data_dir).read("trade_log")
    )


def approx_common_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most frequent volumes, which reveal standard lots and automated traders."""
    return estimates.rank_common_trade_sizes(Dataset(spark, data_dir).read("trade_log"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches of raw trade keys and estimate distinct counts per hour, per day and overall."""
    sketches = estimates.build_hourly_key_sketches(
        Dataset(spark, data_dir).read("trade_log")
    )
    stored_sketches = write_and_reload(
        sketches, Run.new(spark, "approx_distinct_keys").path("sketches")
    )
    return estimates.estimate_distinct_keys(stored_sketches)


def sample_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted random sample of 50 trades per symbol."""
    return estimates.sample_trades(Dataset(spark, data_dir).read("stored_trades"))


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four liquidity classes by trade frequency and size."""
    return liquidity.cluster_by_liquidity(
        Dataset(spark, data_dir).read("stored_trades")
    )


def forecast_activity(
    spark: SparkSession, data_dir: str, split: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Train and save a model of trade activity in the next 15 minutes, and forecast from ``split`` onward."""
    stored_trades = Dataset(spark, data_dir).read("stored_trades")
    return activity.forecast_activity(
        stored_trades, split, Run.new(spark, "forecast_activity").folder
    )


def predict_price_direction(
    spark: SparkSession, data_dir: str, split: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Train and save a classifier for whether the next price is higher, and predict from ``split`` onward."""
    stored_trades = Dataset(spark, data_dir).read("stored_trades")
    return direction.predict_direction(
        stored_trades, split, Run.new(spark, "predict_price_direction").folder
    )


def score_trade_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-symbol baselines for price change, trade size and frequency, and score each streamed trade."""
    dataset = Dataset(spark, data_dir)
    run = Run.new(spark, "score_trade_anomalies")
    anomalies.save_profiles(dataset.read("stored_trades"), run.path("profiles"))
    table = scores_table(run.path("scores"))
    trades = dataset.stream("trade_log", at_once=True)
    run_in_order(
        start_anomaly_scores, trades, "seq", table, run.progress, run.path("profiles")
    )
    return table.read(spark)
