"""Cross-symbol reports: top movers, venue spreads, turnover, condition codes and conversion rates.

Trades are aggregated per symbol before the join to instruments, so no join processes raw trades.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    lit,
    min_by,
    stack,
    struct,
    try_divide,
    unix_micros,
)

from tickflow.functions.json_values import to_codes, with_parsed_json
from tickflow.functions.numbers import positive_or_zero
from tickflow.functions.times import DAY, HOUR, MINUTE, utc_date
from tickflow.operators.bars import compute_closes
from tickflow.operators.ordered import top_per_key
from tickflow.operators.trades import has_turnover, trade_value
from tickflow.workspace import materialize

_BASIS_POINTS = 10_000


def rank_top_movers(stored_trades: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each hour's symbols by absolute return, excluding those with fewer than two trades."""
    returns = (
        compute_closes(stored_trades, HOUR)
        .filter("trade_count >= 2")
        .select(
            col("period_start").alias("hour_start"),
            "symbol",
            "open_price",
            "close_price",
            (col("close_price") / col("open_price") - 1).alias("price_change"),
        )
    )
    ranked = top_per_key(
        returns,
        ["hour_start"],
        [F.abs("price_change").desc(), "symbol"],
        top_n,
        "mover_rank",
    )
    return ranked.select("hour_start", "mover_rank", *returns.columns[1:])


def compute_cross_venue_spreads(
    stored_trades: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute the per-minute spread of last prices for asset pairs traded on two or more venues."""
    group_keys = ("base_asset", "quote_asset", "minute_start")
    latest_first = struct(-unix_micros("closed_at"), "symbol")
    venue_prices = (
        compute_closes(stored_trades, MINUTE)
        .withColumnRenamed("period_start", "minute_start")
        .join(instruments, "symbol")
        .groupBy(*group_keys, "venue")
        .agg(min_by("close_price", latest_first).alias("price"))
    )
    spreads = venue_prices.groupBy(*group_keys).agg(
        count("*").cast("int").alias("venue_count"),
        min_by("venue", struct("price", "venue")).alias("low_venue"),
        F.min("price").alias("low_price"),
        min_by("venue", struct(-col("price"), "venue")).alias("high_venue"),
        F.max("price").alias("high_price"),
    )
    spread_bps = (
        (col("high_price") - col("low_price")) / col("low_price") * _BASIS_POINTS
    )
    return spreads.filter("venue_count >= 2").withColumn("spread_bps", spread_bps)


def roll_up_turnover(stored_trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll up listed instruments' turnover per date and quote asset: by symbol, by venue and overall.

    Turnover is never summed across quote assets.
    """
    market_keys = ("trade_date", "quote_asset")
    symbol_totals = (
        stored_trades.filter(has_turnover())
        .groupBy("symbol", utc_date("trade_timestamp").alias("trade_date"))
        .agg(count("*").alias("trade_count"), F.sum(trade_value()).alias("turnover"))
        .join(instruments, "symbol")
    )
    totals = (
        symbol_totals.withColumn("all", lit("*"))
        .unpivot(
            [*market_keys, "trade_count", "turnover"],
            ["symbol", "venue", "all"],
            "grain",
            "member",
        )
        .groupBy(*market_keys, "grain", "member")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.sum("turnover").alias("turnover"),
        )
    )
    market_turnover = F.sum("turnover").over(Window.partitionBy(*market_keys, "grain"))
    return totals.withColumn("turnover_share", try_divide("turnover", market_turnover))


def count_condition_codes(stored_trades: DataFrame) -> DataFrame:
    """Compute each symbol's trade count, volume and share of trades per condition code.

    Trades are grouped by the raw conditions string first, so each string is parsed once per symbol.
    """
    condition_totals = stored_trades.groupBy("symbol", "trade_conditions").agg(
        count("*").alias("trades"), F.sum(positive_or_zero("volume")).alias("volume")
    )
    codes = array_distinct(array_compact(to_codes(col("listed"))))
    counts = (
        with_parsed_json(condition_totals, "listed", "trade_conditions")
        .withColumn("code", explode(codes))
        .groupBy("symbol", "code")
        .agg(
            F.sum("trades").alias("trade_count"), F.sum("volume").alias("total_volume")
        )
    )
    share = col("trade_count") / col("count")
    return (
        counts.join(stored_trades.groupBy("symbol").count(), "symbol")
        .withColumn("trade_share", share)
        .drop("count")
    )


def compute_conversion_rates(
    stored_trades: DataFrame, instruments: DataFrame, target_asset: str
) -> DataFrame:
    """Compute each asset's daily rate to ``target_asset`` from closing prices along the shortest path.

    This is a breadth-first search over all dates at once. If several instruments lead one hop
    closer to the target, the first by symbol is used.
    """
    edges = materialize(_build_asset_edges(stored_trades, instruments))
    node_keys = ["trade_date", "asset"]
    frontier = (
        edges.filter(col("nearer") == target_asset)
        .select("trade_date", col("nearer").alias("asset"), lit(1.0).alias("rate"))
        .distinct()
    )
    previous_frontier, layers = frontier, []
    while not layers or not frontier.isEmpty():
        candidates = edges.join(
            frontier.withColumnRenamed("asset", "nearer"), ["trade_date", "nearer"]
        )
        rate = col("rate") * col("numerator") / col("denominator")
        # Edges are bidirectional, so any already visited candidate is in one of the last two layers.
        next_layer = (
            candidates.join(previous_frontier.union(frontier), node_keys, "left_anti")
            .groupBy(*node_keys)
            .agg(
                lit(len(layers) + 1).alias("hops"),
                F.min("symbol").alias("via_symbol"),
                min_by(rate, "symbol").alias("rate"),
            )
        )
        layers.append(materialize(next_layer))
        previous_frontier = frontier
        frontier = layers[-1].select(*node_keys, "rate")
    return reduce(DataFrame.union, layers)


def _build_asset_edges(stored_trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return an edge in each direction for every instrument and date with a closing price.

    One unit of ``asset`` is worth ``numerator / denominator`` units of ``nearer``.
    """
    close, one = col("close_price"), lit(1.0)
    edges = stack(
        lit(2),
        "quote_asset",
        "base_asset",
        close,
        one,
        "base_asset",
        "quote_asset",
        one,
        close,
    )
    return (
        compute_closes(stored_trades, DAY)
        .join(instruments, "symbol")
        .select(
            utc_date("period_start").alias("trade_date"),
            "symbol",
            edges.alias("nearer", "asset", "numerator", "denominator"),
        )
    )
