"""Tests that sketches and samples stay within their error bounds."""

import math

import pytest

from tests.support.brute_force import group_by
from tests.support.tables import assert_same_rows, read_rows, collect_rows, run_sql
from tickflow.operators.estimates import sample_trades
from tickflow.plans import estimation
from tickflow.sources.dataset import Dataset


@pytest.fixture(params=["awkward_data", "large_sample_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT symbol, list_sort(list(price * volume)) AS sizes FROM (SELECT DISTINCT * FROM trade_log)
        WHERE symbol IS NOT NULL AND isfinite(price) AND isfinite(volume) AND price > 0 AND volume > 0
        GROUP BY symbol
        """,
    )
    sizes = {row["symbol"]: row["sizes"] for row in exact}
    estimates = collect_rows(estimation.approx_trade_size_quantiles(spark, data_dir))
    assert {row["symbol"]: row["trade_count"] for row in estimates} == {
        s: len(values) for s, values in sizes.items()
    }
    for row in estimates:
        values, count = sizes[row["symbol"]], row["trade_count"]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_distinct_key_counts_are_within_five_percent_in_every_period(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT period_name, count(*) AS row_count, count(DISTINCT (symbol, trade_ms)) AS distinct_keys
        FROM (
            SELECT *, unnest([strftime(received_at, '%Y-%m-%d %H'), received_at::DATE::VARCHAR, 'all']) AS period_name
            FROM trade_log WHERE symbol IS NOT NULL AND trade_ms IS NOT NULL
        )
        GROUP BY period_name
        """,
    )
    estimates = {
        row["period_name"]: row
        for row in collect_rows(estimation.approx_distinct_keys(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        expected_count = pytest.approx(row["distinct_keys"], rel=0.05, abs=2)
        assert estimates[row["period_name"]] == dict(row, distinct_keys=expected_count)


def test_sample_is_complete_weighted_and_uniform_over_time(spark, data_dir):
    stored_by_symbol = group_by(
        read_rows(data_dir, "stored_trades", "symbol", "trade_timestamp"),
        lambda row: row["symbol"],
    )
    sample_by_symbol = group_by(
        collect_rows(estimation.sample_trades(spark, data_dir)),
        lambda row: row["symbol"],
    )
    assert sample_by_symbol.keys() == stored_by_symbol.keys()
    in_older_half = []
    for symbol, sample in sample_by_symbol.items():
        ranks = {row["uuid"]: rank for rank, row in enumerate(stored_by_symbol[symbol])}
        sample.sort(key=lambda row: ranks[row["uuid"]])
        assert [row["slot"] for row in sample] == list(
            range(1, min(50, len(ranks)) + 1)
        )
        assert {(row["population"], row["weight"]) for row in sample} == {
            (len(ranks), len(ranks) / len(sample))
        }
        in_older_half += [
            ranks[row["uuid"]] < len(ranks) / 2 for row in sample if len(ranks) > 50
        ]
    assert sum(in_older_half) / len(in_older_half) == pytest.approx(
        0.5, abs=0.01 + 2 / math.sqrt(len(in_older_half))
    )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_data):
    trades_df = Dataset(spark, awkward_data).read("stored_trades")
    assert_same_rows(
        sample_trades(trades_df.repartition(5, "price")), sample_trades(trades_df)
    )
    assert (
        not sample_trades(trades_df, seed=1)
        .exceptAll(sample_trades(trades_df))
        .isEmpty()
    )
