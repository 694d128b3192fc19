"""Physical plans include the optimizations needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.support.tables import EPOCH, timestamp_at, explain_plan, collect_rows
from tickflow.operators import ranges, reads
from tickflow.operators.trades import has_turnover
from tickflow.plans import analytics, conversion, estimation, lookups, monitoring
from tickflow.session import temporary_settings
from tickflow.sources.dataset import Dataset
from tickflow.workspace import materialize


def test_range_read_pushes_down_symbol_and_time_predicates(spark, sample_data):
    pushed = re.search(
        r"PushedFilters: (.*)",
        explain_plan(lookups.symbol_time_range(spark, sample_data)),
    )[1]
    assert all(
        predicate in pushed
        for predicate in (
            "EqualTo(symbol",
            "GreaterThanOrEqual(trade_",
            "LessThan(trade_",
        )
    )


@pytest.mark.parametrize("query", [monitoring.offset_gaps, monitoring.consumer_lag])
def test_offset_reports_do_not_read_payloads(spark, sample_data, query):
    assert "payload" not in explain_plan(query(spark, sample_data))


@pytest.mark.parametrize(
    "query", [lookups.latest_trades, estimation.sample_trades, analytics.top_movers]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_data, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(query(spark, sample_data))
    )


@pytest.mark.parametrize(
    "query",
    [conversion.message_status, conversion.coerce_trades, conversion.conforming_frames],
)
def test_validation_parses_once_and_shuffles_only_to_deduplicate(
    spark, sample_data, query
):
    plan = explain_plan(query(spark, sample_data))
    assert plan.count("parseJson") == 1 and plan.count("from_json") == 1
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    "query", [analytics.running_vwap, analytics.max_drawdown, monitoring.late_trades]
)
def test_windows_are_partitioned_by_slice(spark, awkward_data, small_slices, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        explain_plan(query(spark, awkward_data)),
    )
    assert windows and all("slice_number" in window for window in windows)


@pytest.mark.parametrize(
    ("answer", "joins"),
    [(reads.trades_by_id, 1), (reads.prices_as_of, 1), (ranges.range_summaries, 2)],
)
def test_hot_lookup_key_triggers_skew_join(spark, sample_data, answer, joins):
    trades = Dataset(spark, sample_data).read("stored_trades")
    trade = collect_rows(trades.filter(has_turnover()).limit(1))[0]
    params = dict(
        uuid=trade["uuid"],
        symbol=trade["symbol"],
        from_time=EPOCH,
        to_time=timestamp_at(10**6),
    )
    skewed_lookups = (
        spark.range(50_000)
        .toDF("lookup_id")
        .withColumns({name: lit(v) for name, v in params.items()})
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_conf):
        result = answer(materialize(skewed_lookups), trades)
        assert result.toArrow().num_rows == 50_000
        assert (
            explain_plan(result).split("== Initial Plan ==")[0].count("skew=true")
            == joins
        )
