"""Tests for the iterative and tiled operators on worst-case inputs."""

import random

from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    collect_rows,
    write_dataset,
)
from tickflow.operators.clipping import sigma_clip_prices
from tickflow.operators.components import connected_components
from tickflow.operators.correlations import compute_correlations, build_return_series
from tickflow.plans import analytics
from tickflow.sources.dataset import Dataset


def make_stored_trades(symbol, prices, seconds_apart=1):
    return [
        dict(
            symbol=symbol, price=price, trade_timestamp=timestamp_at(n * seconds_apart)
        )
        for n, price in enumerate(prices)
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (900, 901),
        (901, 900),
        (902, 902),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 800), 999], 500
    ) | {901: 900}


def test_sigma_clipping_iterates_until_every_day_converges(spark, tmp_path):
    prices = [100.0 + n % 3 for n in range(60)] + [100.0 + 20**n for n in range(1, 5)]
    trades = (
        make_stored_trades("ladder", prices)
        + make_stored_trades("flat", [0.1] * 30)
        + make_stored_trades("calm", [1.0, 2.0, 3.0, 4.0])
    )
    data_dir = write_dataset(
        tmp_path,
        {
            "stored_trades": trades
            + make_stored_trades("to one", [0.1] * 99 + [1.0, 9.0, 99.0])
        },
    )
    clipped = collect_rows(
        sigma_clip_prices(Dataset(spark, data_dir).read("stored_trades"))
    )
    assert max(row["rounds"] for row in clipped) == 4
    assert_same_rows(clipped, brute_force.clipped_reference_prices(data_dir))


def test_ema_is_numerically_stable_over_full_days_and_extreme_prices(spark, tmp_path):
    rng = random.Random(2)
    trades = make_stored_trades(
        "A", [10 ** rng.uniform(-8, 8) for _ in range(3 * 1440)], seconds_apart=60
    )
    data_dir = write_dataset(
        tmp_path,
        {"stored_trades": trades + make_stored_trades("B", [1.0, 5.0, 2.0], 86_400)},
    )
    assert_same_rows(
        analytics.price_ema(spark, data_dir), brute_force.price_ema(data_dir)
    )


def test_conversion_rates_use_shortest_path_in_long_cycle(spark, tmp_path):
    assets = ["NUMR", *(f"A{n}" for n in range(13)), "NUMR", "NUMR"]
    pairs = [
        (a, b) if n % 2 else (b, a) for n, (a, b) in enumerate(zip(assets, assets[1:]))
    ]
    instruments = [
        dict(symbol=f"{a}-{b}", venue="V", base_asset=a, quote_asset=b)
        for a, b in pairs
    ]
    trades = [
        trade
        for n, row in enumerate(instruments)
        for trade in make_stored_trades(row["symbol"], [1.0, n + 2.0])
    ]
    data_dir = write_dataset(
        tmp_path, {"stored_trades": trades, "instruments": instruments}
    )
    rates = collect_rows(analytics.conversion_rates(spark, data_dir))
    assert max(row["hops"] for row in rates) == 7
    assert_same_rows(rates, brute_force.conversion_rates(data_dir))
