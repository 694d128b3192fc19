"""Fixed-size summaries: quantile and distinct-count sketches, frequent trade sizes and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from tickflow.functions.numbers import is_positive
from tickflow.functions.times import HOUR, floor_time, window_index, utc_date
from tickflow.operators.ordered import top_per_key
from tickflow.operators.trades import deduplicate_trade_log, has_turnover, trade_value

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_REGISTER_BITS = 14


def estimate_trade_size_quantiles(
    trade_log: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each symbol's median, 90th and 99th percentile of trade value (price * volume)."""
    valid_trades = trade_log.filter(isnotnull("symbol") & has_turnover())
    estimates = percentile_approx(
        "value", list(_QUANTILES.values()), round(1 / rank_error)
    )
    symbol_stats = (
        deduplicate_trade_log(
            valid_trades.withColumn("value", trade_value()), "symbol", "value"
        )
        .groupBy("symbol")
        .agg(count("*").alias("trade_count"), estimates.alias("estimates"))
    )
    quantiles = (col("estimates")[i].alias(name) for i, name in enumerate(_QUANTILES))
    return symbol_stats.select("symbol", "trade_count", *quantiles)


def rank_common_trade_sizes(trade_log: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the most frequent trade volumes for each symbol.

    The counts are exact. A frequent-items sketch would return nothing for a symbol whose volumes
    are all distinct, and it would not avoid the larger shuffle needed for deduplication.
    """
    valid_trades = trade_log.filter(isnotnull("symbol") & is_positive("volume"))
    size_counts = (
        deduplicate_trade_log(valid_trades, "symbol", "volume")
        .groupBy("symbol", "volume")
        .count()
    )
    totals = size_counts.groupBy("symbol").agg(F.sum("count").alias("trade_count"))
    ranked = top_per_key(
        size_counts, ["symbol"], [desc("count"), "volume"], top_n, "size_rank"
    )
    return ranked.join(totals, "symbol").select(
        "symbol",
        "size_rank",
        "trade_count",
        "volume",
        col("count").alias("estimated_count"),
    )


def build_hourly_key_sketches(trade_log: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the (symbol, trade_ms) keys received in each hour."""
    sketch = hll_sketch_agg(xxhash64("symbol", "trade_ms"), _SKETCH_REGISTER_BITS)
    return (
        trade_log.filter(isnotnull("symbol") & isnotnull("trade_ms"))
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct key counts per hour, per date and overall by merging hourly sketches."""
    day = utc_date("hour_start").cast("string")
    hour = format_string(
        "%s %02d", day, pmod(window_index("hour_start", HOUR), lit(24))
    )
    periods = sketches.withColumn("period_name", explode(array(hour, day, lit("all"))))
    return periods.groupBy("period_name").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_keys"),
    )


def sample_trades(
    stored_trades: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` trades per symbol; ``weight`` is how many trades each represents.

    The sample takes the lowest id hashes, so it is deterministic and independent of input order.
    Each task shuffles at most ``sample_size`` rows per symbol.
    """
    sampled = top_per_key(
        stored_trades,
        ["symbol"],
        [xxhash64(lit(seed), "uuid"), "uuid"],
        sample_size,
        "draw",
    )
    slot = row_number().over(
        Window.partitionBy("symbol").orderBy("trade_timestamp", "uuid")
    )
    population_sizes = stored_trades.groupBy("symbol").agg(
        count("*").alias("population")
    )
    return (
        sampled.select("symbol", slot.alias("slot"), "uuid", "trade_timestamp", "price")
        .join(population_sizes, "symbol")
        .withColumn("weight", col("population") / least("population", lit(sample_size)))
    )
