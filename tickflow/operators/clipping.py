"""Outlier-resistant daily reference prices per symbol, computed by sigma clipping.

Prices are materialized once. Clipping only narrows a day's price range, so the state between iterations
is one row per unconverged symbol and day. Each iteration is one aggregation that can split a skewed day across tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp

from tickflow.functions.times import utc_date
from tickflow.operators.prices import select_ticks
from tickflow.settings import SettingError
from tickflow.workspace import materialize

_DAY_KEYS = ["symbol", "trade_date"]


def sigma_clip_prices(trades: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Iteratively remove prices more than ``num_stddevs`` standard deviations from the daily mean.

    Returns one row per symbol and date with the mean, minimum and maximum of the remaining prices.
    """
    if num_stddevs < 1:
        raise SettingError(
            "clipping at less than one deviation could remove every price"
        )

    def is_outlier(price_col: str) -> Column:
        return F.abs(col(price_col) - col("reference_price")) > num_stddevs * col(
            "deviation"
        )

    low = col("low_price")
    high = col("high_price")
    has_outliers = (low < high) & (is_outlier("low_price") | is_outlier("high_price"))
    prices = materialize(
        select_ticks(trades).select(
            "symbol", utc_date("trade_timestamp").alias("trade_date"), "price"
        )
    )
    stats = materialize(
        _compute_price_stats(prices, _DAY_KEYS).withColumn("trades", col("kept_trades"))
    )
    converged = []
    while True:
        converged.append(
            stats.filter(~has_outliers).withColumn("rounds", lit(len(converged)))
        )
        if stats.filter(has_outliers).isEmpty():
            break
        inliers = prices.join(stats.filter(has_outliers), _DAY_KEYS).filter(
            col("price").between(low, high) & ~is_outlier("price")
        )
        stats = materialize(_compute_price_stats(inliers, [*_DAY_KEYS, "trades"]))

    removed_count = (col("trades") - col("kept_trades")).alias("removed_trades")
    return reduce(DataFrame.unionByName, converged).select(
        *_DAY_KEYS,
        "kept_trades",
        removed_count,
        "rounds",
        "reference_price",
        "low_price",
        "high_price"
    )


def _compute_price_stats(prices: DataFrame, keys: list[str]) -> DataFrame:
    return prices.groupBy(*keys).agg(
        count("*").alias("kept_trades"),
        avg("price").alias("reference_price"),
        stddev_samp("price").alias("deviation"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
