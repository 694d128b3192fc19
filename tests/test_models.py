"""Models beat their baselines on held-out data, have no look-ahead leakage, and can be reloaded."""

import json
import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support.brute_force import group_by, read_valid_ticks
from tests.support.tables import (
    START_MS,
    assert_same_rows,
    timestamp_at,
    collect_column,
    make_df,
    read_rows,
    collect_rows,
)
from tickflow.models import anomalies
from tickflow.models.activity import ACTIVITY_FORECASTER, forecast_activity
from tickflow.models.direction import DIRECTION_FORECASTER, predict_direction
from tickflow.models.liquidity import cluster_by_liquidity
from tickflow.plans.estimation import TRAINED_UNTIL
from tickflow.sources.dataset import Dataset

SLOT = timedelta(minutes=15)


@pytest.fixture
def stored(spark, large_sample_data):
    return Dataset(spark, large_sample_data).read("stored_trades")


def load_evaluation(model_dir):
    (part_file,) = (model_dir / "evaluation").glob("part-*")
    return json.loads(part_file.read_text())


def test_activity_forecast_beats_training_mean_baseline(
    stored, large_sample_data, tmp_path
):
    counts = Counter(
        (
            row["symbol"],
            TRAINED_UNTIL + (row["trade_timestamp"] - TRAINED_UNTIL) // SLOT * SLOT,
        )
        for row in read_rows(large_sample_data, "stored_trades")
    )
    examples = [
        dict(
            symbol=symbol,
            slot_start=start,
            trade_count=count,
            next_count=counts[symbol, start + SLOT],
        )
        for (symbol, start), count in counts.items()
    ]
    forecasts = collect_rows(forecast_activity(stored, TRAINED_UNTIL, str(tmp_path)))
    predicted = np.log1p([row.pop("predicted_count") for row in forecasts])
    assert_same_rows(
        forecasts, (row for row in examples if row["slot_start"] >= TRAINED_UNTIL)
    )

    actual = np.log1p([row["next_count"] for row in forecasts])
    baseline = np.log1p(
        [
            row["next_count"]
            for row in examples
            if row["slot_start"] + 2 * SLOT <= TRAINED_UNTIL
        ]
    ).mean()
    errors = dict(
        model_error=np.mean((predicted - actual) ** 2),
        baseline_error=np.mean((baseline - actual) ** 2),
    )
    assert (
        predicted.min() >= 0 and errors["model_error"] < 0.8 * errors["baseline_error"]
    )
    assert load_evaluation(tmp_path) == pytest.approx(
        dict(errors, examples=len(forecasts))
    )


def test_direction_model_beats_class_prior_baseline(
    stored, large_sample_data, tmp_path
):
    by_symbol = group_by(
        read_valid_ticks(large_sample_data), lambda trade: trade["symbol"]
    )
    pairs = [pair for trades in by_symbol.values() for pair in pairwise(trades)]
    predictions = collect_rows(predict_direction(stored, TRAINED_UNTIL, str(tmp_path)))
    probabilities = np.array([row.pop("up_probability") for row in predictions])
    held_out = (
        dict(
            symbol=curr["symbol"],
            trade_timestamp=curr["trade_timestamp"],
            went_up=nxt["price"] > curr["price"],
        )
        for curr, nxt in pairs
        if curr["trade_timestamp"] >= TRAINED_UNTIL
    )
    assert_same_rows(predictions, held_out)

    actual = np.array([row["went_up"] for row in predictions])
    baseline = np.mean(
        [
            nxt["price"] > curr["price"]
            for curr, nxt in pairs
            if nxt["trade_timestamp"] < TRAINED_UNTIL
        ]
    )
    errors = dict(
        model_error=np.mean((probabilities - actual) ** 2),
        baseline_error=np.mean((baseline - actual) ** 2),
    )
    assert (
        0 < probabilities.min() < probabilities.max() < 1
        and errors["model_error"] < errors["baseline_error"]
    )
    assert load_evaluation(tmp_path) == pytest.approx(
        dict(errors, examples=len(predictions))
    )


@pytest.mark.parametrize(
    "task", [ACTIVITY_FORECASTER, DIRECTION_FORECASTER], ids=["activity", "direction"]
)
def test_estimates_do_not_change_when_later_trades_are_removed(
    spark, awkward_data, small_slices, tmp_path, task
):
    trades = Dataset(spark, awkward_data).read("stored_trades")
    split = timestamp_at(0)
    cutoff = timestamp_at(12 * 3600)
    backtest_df = task.backtest(trades, split, str(tmp_path / "all")).filter(
        col("made_at") < cutoff
    )
    history_df = trades.filter(col("trade_timestamp") < cutoff)
    task.backtest(history_df.repartition(3), split, str(tmp_path / "earlier"))
    rescored_df = task.score(history_df, str(tmp_path / "earlier")).join(
        backtest_df, ["symbol", "made_at"], "left_semi"
    )
    assert not backtest_df.isEmpty()
    assert_same_rows(
        *(
            df.select("symbol", "made_at", "estimate")
            for df in (rescored_df, backtest_df)
        )
    )


@pytest.mark.parametrize("data_dir", ["sample_data", "large_sample_data"])
def test_liquidity_clusters_are_compact_converged_and_deterministic(
    spark, request, data_dir
):
    trades = Dataset(spark, request.getfixturevalue(data_dir)).read("stored_trades")
    assignments = collect_rows(cluster_by_liquidity(trades))
    points = np.array(
        [(row["log_trades"], row["mean_log_value"]) for row in assignments]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["cluster_id"] for row in assignments])
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            ((points - points[labels == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(4)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.98
    assert np.choose(labels, distances).sum() <= 0.4 * (points**2).sum()
    assert_same_rows(cluster_by_liquidity(trades.repartition(7)), assignments)


@pytest.mark.parametrize("count", [1, 3])
def test_symbols_with_identical_features_form_one_cluster(spark, count):
    trades = make_df(
        spark,
        "stored_trades",
        [dict(symbol=str(n), price=0.1, volume=3.0) for n in range(count)],
    )
    assert (
        collect_column(cluster_by_liquidity(trades), "cluster_id", "symbol")
        == [0] * count
    )


def test_flags_injected_anomalies_without_false_positives(spark, small_slices):
    rng = random.Random(3)

    def make_normal_trade(symbol):
        return dict(
            symbol=symbol,
            price=100 + rng.gauss(0, 0.05),
            volume=rng.lognormvariate(0, 0.3),
        )

    history = [
        dict(make_normal_trade("A"), trade_timestamp=timestamp_at(n + rng.random() / 2))
        for n in range(500)
    ]
    trades = [
        dict(make_normal_trade("A"), seq=n, trade_ms=START_MS + 1000 * n)
        for n in range(200)
    ]
    trades += [
        dict(make_normal_trade("unseen"), seq=200 + n, trade_ms=START_MS + 1000 * n)
        for n in range(20)
    ]
    trades[50]["price"] *= 1.5
    trades[100]["volume"] *= 1000
    trades[150]["price"] = None
    trades[199]["trade_ms"] += 3_600_000
    trades[210]["price"] /= 10

    profiles = anomalies.fit_profiles(make_df(spark, "stored_trades", history))
    scores = collect_rows(
        anomalies.score(make_df(spark, "trade_log", trades), profiles)
    )

    assert len(scores) == len(trades) and all(
        0 <= row["anomaly_score"] <= 1 for row in scores
    )
    flagged = {row["seq"]: row["reason"] for row in scores if row["is_anomaly"]}
    assert flagged == {
        50: "move",
        100: "size",
        150: "invalid",
        199: "pace",
        210: "move",
    }
