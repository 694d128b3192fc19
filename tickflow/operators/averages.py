"""Average trade value (price * volume) per symbol over tumbling, sliding and trailing windows."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    unix_seconds,
    when,
)

from tickflow.functions.ids import deterministic_uuid
from tickflow.functions.times import floor_time, add_seconds
from tickflow.operators.ordered import slice_rows
from tickflow.operators.trades import (
    deduplicate_trade_log,
    has_key,
    has_value,
    filter_keyed_trades,
    trade_value,
)
from tickflow.settings import SettingError

WINDOW_SECONDS = 15
GRACE_SECONDS = 60
_WINDOW_KEYS = ("symbol", "window_start")
_TIME_BUCKET_KEYS = ("stretch", "symbol")
# One block per time bucket is shuffled twice. Larger buckets replicate fewer rows but are more prone to skew.
_BLOCKS_PER_BUCKET = 8
# Caps the broadcast list of hot buckets. The per-task row limit is raised as needed to stay within it.
_MAX_HOT_BUCKETS = 100_000


def compute_window_sums(
    trades: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Count typed trades and sum their value per symbol and epoch-aligned event-time window.

    Sliding windows are rolled up from panes one slide long, so each trade is aggregated only once.
    """
    slide = slide_seconds or window_seconds
    if slide < 1 or window_seconds % slide:
        raise SettingError(
            f"a window of {window_seconds} s cannot advance by {slide} s"
        )
    panes = (
        filter_keyed_trades(trades.filter(has_value()))
        .groupBy("symbol", floor_time("trade_timestamp", slide).alias("window_start"))
        .agg(count("*").alias("trade_count"), F.sum(trade_value()).alias("value_sum"))
    )
    if slide == window_seconds:
        return panes
    window_starts = array(
        *(
            add_seconds("window_start", -offset)
            for offset in range(0, window_seconds, slide)
        )
    )
    return add_sums(panes.withColumn("window_start", explode(window_starts)))


def add_sums(sums: DataFrame) -> DataFrame:
    """Merge partial counts and sums by symbol and window."""
    return sums.groupBy(*_WINDOW_KEYS).agg(
        F.sum("trade_count").alias("trade_count"), F.sum("value_sum").alias("value_sum")
    )


def build_average_rows(
    sums: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build averages table rows from window sums by adding the window end, mean, UUID and ingest timestamp."""
    return sums.withColumns(
        {
            "window_end": add_seconds("window_start", window_seconds),
            "price_volume_multiply": col("value_sum") / col("trade_count"),
            "uuid": deterministic_uuid(
                "average", unix_seconds("window_start"), "symbol"
            ),
            "ingest_timestamp": current_timestamp(),
        }
    )


def with_lateness(
    trade_log: DataFrame, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Filter to trades eligible for averages. ``is_late`` flags those received after their window's grace period."""
    start = floor_time("trade_timestamp", WINDOW_SECONDS)
    is_late = col("received_at") > add_seconds(start, WINDOW_SECONDS + grace_seconds)
    return filter_keyed_trades(trade_log.filter(has_value())).withColumns(
        {"window_start": start, "is_late": is_late}
    )


def find_incomplete_windows(
    trade_log: DataFrame, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Return the complete sums and ``late_trades`` count for each window with at least one late trade."""
    trades = deduplicate_trade_log(
        with_lateness(trade_log, grace_seconds),
        *_WINDOW_KEYS,
        "price",
        "volume",
        "is_late",
    )
    windows = trades.groupBy(*_WINDOW_KEYS).agg(
        count("*").alias("trade_count"),
        F.sum(trade_value()).alias("value_sum"),
        count_if("is_late").alias("late_trades"),
    )
    return windows.filter("late_trades > 0")


def compute_trailing_averages(
    trade_log: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the symbol's mean trade value over the trailing window ending at each trade.

    Time is split into blocks one window long, which are grouped into time buckets (``stretch``).
    A single shuffle by symbol and bucket covers both deduplication and the window sums. Bucket sizes
    are counted first to choose the partition count and detect hot buckets too large for one task.
    Hot buckets are pre-aggregated per millisecond, and their means are joined back to the trades.
    """
    spark = trade_log.sparkSession
    window_ms = window_seconds * 1000
    bucketed = _assign_time_buckets(trade_log.filter(has_key()), window_ms)
    bucket_sizes = bucketed.groupBy(*_TIME_BUCKET_KEYS).count()
    total_rows, max_bucket_size = (
        bucket_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    row_limit = max(slice_rows(spark), total_rows // _MAX_HOT_BUCKETS)
    # Each row is replicated into two blocks, doubling the rows a task has to sort.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(2 * total_rows / row_limit)
    )
    valid = bucketed.filter(has_value()).select(
        "seq", *_TIME_BUCKET_KEYS, "trade_ms", trade_value().alias("value")
    )
    if max_bucket_size <= row_limit:
        return _compute_means_in_partition(valid, window_ms, num_tasks)
    hot_buckets = broadcast(bucket_sizes.filter(col("count") > row_limit))
    cold, hot = (
        valid.join(hot_buckets, list(_TIME_BUCKET_KEYS), how)
        for how in ("left_anti", "left_semi")
    )
    return _compute_means_in_partition(cold, window_ms, num_tasks).union(
        _compute_means_by_join(hot, window_ms, num_tasks)
    )


def _assign_time_buckets(trades: DataFrame, window_ms: int) -> DataFrame:
    """Add the time bucket (``stretch``), replicating trades in a bucket's last block into the next bucket."""
    first, last = (
        floor((col("trade_ms") + offset) / (window_ms * _BLOCKS_PER_BUCKET))
        for offset in (0, window_ms)
    )
    return trades.withColumn("stretch", explode(sequence(first, last)))


def _compute_means_in_partition(
    df: DataFrame, window_ms: int, num_tasks: int
) -> DataFrame:
    """Compute trailing means with each time bucket's trades co-located in one partition."""
    trades = deduplicate_trade_log(
        df.repartition(num_tasks, *_TIME_BUCKET_KEYS),
        *_TIME_BUCKET_KEYS,
        "trade_ms",
        "value",
    )
    # Sum per millisecond first, so large values that cancel within it do not cause precision loss in the window sums.
    ms_spec = Window.partitionBy("block", *_TIME_BUCKET_KEYS, "phase", "shift").orderBy(
        "seq"
    )
    ms_sum = F.sum("value").over(
        ms_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    partial_sums = {
        "trades": lit(1),
        "value": when(row_number().over(ms_spec) == 1, ms_sum),
    }
    return _compute_span_means(
        _assign_blocks(trades, window_ms).withColumns(partial_sums), "seq"
    )


def _compute_means_by_join(df: DataFrame, window_ms: int, num_tasks: int) -> DataFrame:
    """Compute trailing means without shuffling all trades of a bucket, or even a millisecond, to one task."""
    trades = deduplicate_trade_log(df, *_TIME_BUCKET_KEYS, "trade_ms", "value")
    ms_sums = trades.groupBy(*_TIME_BUCKET_KEYS, "trade_ms").agg(
        count("*").alias("trades"), F.sum("value").alias("value")
    )
    means = _compute_span_means(
        _assign_blocks(ms_sums.repartition(num_tasks, *_TIME_BUCKET_KEYS), window_ms),
        "stretch",
    )
    # Spark can split a skewed key in a sort-merge join, but not if it broadcasts the means after shuffling the trades.
    return (
        trades.join(means.hint("merge"), ["trade_ms", *_TIME_BUCKET_KEYS])
        .select("seq", *means.columns)
        .drop("stretch")
    )


def _assign_blocks(df: DataFrame, window_ms: int) -> DataFrame:
    """Assign each row to its own ``block`` and the next (``shift`` 1), dropping blocks outside its time bucket."""
    replicated = df.withColumn("shift", explode(lit([0, 1]))).withColumns(
        {
            "block": floor(col("trade_ms") / window_ms) + col("shift"),
            "phase": col("trade_ms") % window_ms,
        }
    )
    return replicated.filter(floor(col("block") / _BLOCKS_PER_BUCKET) == col("stretch"))


def _compute_span_means(blocks: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute trailing counts and means from the current block's prefix sum plus the previous block's suffix sum.

    Both are running sums, which avoids the precision loss caused by subtraction.
    """
    in_current_block = col("shift") == 0
    block_spec = Window.partitionBy("block", *_TIME_BUCKET_KEYS).rangeBetween(
        Window.unboundedPreceding, 0
    )
    prefix_spec = block_spec.orderBy("phase")
    suffix_spec = block_spec.orderBy(desc("phase"), "shift")
    window_sums = {
        name: F.sum(when(in_current_block, col(name))).over(prefix_spec)
        + F.sum(when(in_current_block, 0).otherwise(col(name))).over(suffix_spec)
        for name in ("trades", "value")
    }
    return (
        blocks.withColumns(window_sums)
        .filter(in_current_block)
        .select(
            *keep_cols,
            "symbol",
            "trade_ms",
            col("trades").alias("trade_count"),
            (col("value") / col("trades")).alias("price_volume_multiply"),
        )
    )
