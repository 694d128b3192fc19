"""Sliced processing matches a single pass per key and splits hot keys across slices."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from tests.support.brute_force import group_by
from tests.support.tables import assert_same_rows, timestamp_at, collect_column, make_df
from tickflow.operators.alerts import PriceMove
from tickflow.operators.ordered import SLICE, Slices
from tickflow.operators.sequential import with_outcome
from tickflow.operators.throttle import RateLimit, throttle
from tickflow.session import temporary_settings

pytestmark = pytest.mark.usefixtures("small_slices")


@pytest.fixture(scope="module")
def events():
    """Return events with sparse positions spanning the int64 range and a mix of hot, null and rare keys."""
    rng = random.Random(7)
    positions = sorted(
        {rng.randint(-(2**bits), 2**bits) for bits in range(1, 63) for _ in range(20)}
    )
    keys = ["hot"] * 30 + [None] * 10 + ["warm"] * 5 + ["rare", "rarer"]
    return [
        {"key": rng.choice(keys), "position": position, "value": rng.randint(90, 110)}
        for position in [-(2**63), *positions, 2**63 - 1]
    ]


@pytest.fixture
def rows(spark, events):
    return spark.createDataFrame(
        pa.Table.from_pylist(random.Random(1).sample(events, len(events)))
    )


def test_hot_key_is_spread_across_slices(rows):
    slice_sizes = (
        Slices.of(rows, "position")
        .label(rows)
        .filter("key = 'hot'")
        .groupBy(SLICE)
        .count()
    )
    largest, total = slice_sizes.agg(F.max("count"), F.sum("count")).first()
    assert largest < total / 8


def test_secondary_sort_column_splits_ties(spark):
    tied_df = spark.range(1000).withColumn("instant", lit(5))
    slice_sizes = (
        Slices.of(tied_df, "instant", "id").label(tied_df).groupBy(SLICE).count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 150


def test_running_totals_continue_across_slices(rows, events):
    totals = Slices.of(rows, "position").running(
        rows, ["key"], total=(F.sum, "value"), peak=(F.max, "value")
    )
    expected = []
    for group in group_by(events, lambda event: event["key"]).values():
        values = [event["value"] for event in group]
        expected += [
            dict(e, total=t, peak=p)
            for e, t, p in zip(group, accumulate(values), accumulate(values, max))
        ]
    assert_same_rows(totals, expected)


@pytest.mark.parametrize("reach", [1, 7])
def test_neighbours_span_slices_smaller_than_window_frame(rows, events, reach):
    def collect_neighbours(window):
        return {
            "around": collect_list("position").over(window.rowsBetween(-reach, reach))
        }

    expected = [
        dict(
            event,
            around=[
                neighbour["position"]
                for neighbour in group[max(0, i - reach) : i + reach + 1]
            ],
        )
        for group in group_by(events, lambda event: event["key"]).values()
        for i, event in enumerate(group)
    ]
    assert_same_rows(
        Slices.of(rows, "position").neighbours(
            rows, ["key"], reach, collect_neighbours
        ),
        expected,
    )


@pytest.mark.parametrize("batch_rows", ["1", "7"])
def test_rule_outcomes_are_independent_of_slicing_and_arrow_batch_size(
    spark, rows, events, batch_rows
):
    rule, expected = PriceMove(0.1), []
    for group in group_by(events, lambda event: event["key"]).values():
        outcomes = rule.decide(
            np.array([]), np.array([float(event["value"]) for event in group])
        )
        expected += [
            dict(event, outcome=outcome)
            for event, outcome in zip(group, outcomes.tolist())
        ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = with_outcome(
            rows, Slices.of(rows, "position"), "key", col("value").cast("double"), rule
        )
        assert_same_rows(actual, expected)


def apply_rule_in_slices(rule, slices):
    state, outcomes = slices[0][:0], []
    for values in slices:
        outcomes.append(rule.decide(state, values))
        state = rule.advance(state, rule.digest(values))
    return np.concatenate(outcomes)


@st.composite
def walks(draw, steps):
    """Generate a random walk split into slices."""
    chunks = draw(
        st.lists(
            st.lists(st.sampled_from(steps), min_size=1, max_size=30),
            min_size=1,
            max_size=6,
        )
    )
    return np.split(
        np.cumsum(np.concatenate(chunks)),
        np.cumsum([len(chunk) for chunk in chunks])[:-1],
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    walks([0, 0.002, -0.002, 0.005, -0.005, 0.009, -0.009, 0.02, -0.031]),
    st.sampled_from([0.004, 0.01, 0.5]),
)
def test_digests_preserve_anchor_price_across_slices(slices, threshold):
    rule = PriceMove(threshold)
    prices = [100 * np.exp(log_returns) for log_returns in slices]
    np.testing.assert_array_equal(
        apply_rule_in_slices(rule, prices),
        apply_rule_in_slices(rule, [np.concatenate(prices)]),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(walks([0, 0, 0, 1, 250_000, 500_000, 999_999, 1_000_000]), st.integers(1, 4))
def test_digests_preserve_rate_limit_state_across_slices(slices, quota):
    rule = RateLimit(quota, window_seconds=1)
    np.testing.assert_array_equal(
        apply_rule_in_slices(rule, slices),
        apply_rule_in_slices(rule, [np.concatenate(slices)]),
    )


def test_rejected_requests_do_not_consume_quota(spark):
    seconds = [0, 1, 2, 9, 10, 11, 12]
    requests = make_df(
        spark,
        "api_requests",
        [{"request_id": s, "requested_at": timestamp_at(s)} for s in seconds],
    )
    admitted = throttle(requests, RateLimit(max_requests=2, window_seconds=10)).filter(
        "admitted"
    )
    assert collect_column(admitted, "request_id", "request_id") == [0, 1, 10, 11]
