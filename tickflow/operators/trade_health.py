"""Data quality metrics for trade ingestion: invalid values, late arrivals, latency and data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tickflow.functions.columns import null_as_false
from tickflow.functions.numbers import is_positive, positive_or_zero
from tickflow.functions.times import (
    DAY,
    HOUR,
    floor_time,
    from_epoch_ms,
    add_seconds,
    utc_date,
)
from tickflow.operators.delays import compute_delay_percentiles
from tickflow.operators.envelopes import decode_records, extract_topic_trades
from tickflow.operators.joins import join_hot_keys
from tickflow.operators.ordered import Slices
from tickflow.operators.trades import (
    deduplicate_trade_log,
    has_key,
    filter_keyed_trades,
)
from tickflow.sources.topics import POSITION_COLUMNS

_TRADE_KEYS = ["symbol", "trade_timestamp"]


def profile_quality(trade_log: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count data quality issues in raw trades per arrival hour, including those that pass validation."""
    traded_at = from_epoch_ms("trade_ms")
    issue_flags = {
        "null_symbol": isnull("symbol"),
        "unlisted_symbol": isnotnull("symbol") & isnull("listed"),
        "bad_price": ~null_as_false(is_positive("price")),
        "bad_volume": ~null_as_false(is_positive("volume")),
        "bad_time": traded_at.isNull(),
        "future_time": null_as_false(traded_at > col("received_at")),
        "stale_time": null_as_false(add_seconds(traded_at, DAY) < col("received_at")),
    }
    flagged_trades = (
        trade_log.join(
            instruments.select("symbol", lit(True).alias("listed")), "symbol", "left"
        )
        .withColumns({"hour_start": floor_time("received_at", HOUR), **issue_flags})
        .groupBy("seq", "hour_start", *issue_flags)
        .count()
    )
    return flagged_trades.groupBy("hour_start").agg(
        count("*").alias("trade_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        *(count_if(name).alias(name) for name in issue_flags),
    )


def find_late_trades(trade_log: DataFrame, tolerance_ms: int = 15_000) -> DataFrame:
    """Return trades more than ``tolerance_ms`` behind the latest event time seen so far for their symbol."""
    trades = trade_log.filter(has_key()).select("seq", "symbol", "trade_ms")
    slices = Slices.of(trades, "seq")
    with_max_time = slices.running(
        slices.uncrowded(trades), ["symbol"], newest_seen_ms=(F.max, "trade_ms")
    )
    with_lateness = with_max_time.withColumn(
        "behind_ms", col("newest_seen_ms") - col("trade_ms")
    )
    return with_lateness.filter(col("behind_ms") > tolerance_ms).distinct()


def compute_overwrite_loss(trade_log: DataFrame) -> DataFrame:
    """Compute the trades and volume lost by keeping one trade per millisecond, by symbol and date."""
    trades = deduplicate_trade_log(
        filter_keyed_trades(trade_log).withColumn("volume", positive_or_zero("volume")),
        *_TRADE_KEYS,
        "volume",
    )
    key_stats = trades.groupBy(*_TRADE_KEYS).agg(
        count("*").alias("writes"), F.max("seq").alias("kept_seq")
    )
    joined = join_hot_keys(trades, key_stats.filter("writes > 1"), _TRADE_KEYS, "left")
    is_overwritten = col("seq") != col("kept_seq")
    return joined.groupBy(
        "symbol", utc_date("trade_timestamp").alias("trade_date")
    ).agg(
        count("*").alias("trade_count"),
        count_if(is_overwritten).alias("lost_trades"),
        F.sum("volume").alias("total_volume"),
        F.sum(when(is_overwritten, col("volume")).otherwise(0.0)).alias("lost_volume"),
        coalesce(F.max("writes"), lit(1)).alias("largest_collision"),
    )


def compute_ingest_latency(stored: DataFrame) -> DataFrame:
    """Compute exact percentiles of trade-to-ingest latency per ingest hour."""
    with_hour = stored.withColumn("hour_start", floor_time("ingest_timestamp", HOUR))
    return compute_delay_percentiles(
        with_hour, ["hour_start"], "trade_timestamp", "ingest_timestamp", "trade_count"
    )


def reconcile(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile the topic with the table, marking each topic key ``same``, ``differs`` or ``missing``."""
    values = struct("price", "volume")
    topic_trades = (
        filter_keyed_trades(extract_topic_trades(decode_records(records)))
        .groupBy("trade_timestamp", "symbol")
        .agg(max_by(values, struct(*POSITION_COLUMNS, "pos")).alias("topic"))
    )
    status = when(isnull("stored"), "missing").when(
        col("stored") == col("topic"), "same"
    )
    value_columns = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("topic", "stored")
        for name in ("price", "volume")
    )
    joined = topic_trades.join(
        stored.select(*_TRADE_KEYS, values.alias("stored")), _TRADE_KEYS, "left"
    )
    return joined.select(
        *_TRADE_KEYS, status.otherwise("differs").alias("status"), *value_columns
    )
