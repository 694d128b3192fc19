"""Feed health metrics: gaps, resent frames and the trade ingestion funnel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    isnotnull,
    lag,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tickflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    is_valid_epoch_ms,
    micros_between,
    window_index,
)
from tickflow.operators.envelopes import explode_trades
from tickflow.operators.frames import (
    get_accepted_frames,
    validate_frames,
    data_elements,
    parse_texts,
)
from tickflow.operators.joins import join_hot_keys
from tickflow.operators.ordered import Slices
from tickflow.operators.subscriptions import get_first_subscriptions
from tickflow.schemas.avro_schema import envelope_schema
from tickflow.workspace import materialize


def find_feed_gaps(frames: DataFrame, threshold_seconds: int = MINUTE) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in which an open connection delivered no frames.

    Frames are grouped into time buckets of that length. A longer gap cannot fit inside a bucket,
    so only the first and last frame of each bucket are compared.
    """
    buckets = frames.groupBy(
        "connection_id", window_index("received_at", threshold_seconds)
    ).agg(
        F.min(struct("received_at", "frame_id")).alias("first"),
        F.max("received_at").alias("last"),
    )
    connection_window = Window.partitionBy("connection_id").orderBy("last")
    gap_micros = micros_between("silent_from", "first.received_at")
    gaps = buckets.withColumn("silent_from", lag("last").over(connection_window))
    return gaps.filter(gap_micros > threshold_seconds * MICROS_PER_SECOND).select(
        "connection_id",
        "silent_from",
        col("first.received_at").alias("silent_to"),
        (gap_micros / MICROS_PER_SECOND).alias("silent_seconds"),
        col("first.frame_id").alias("next_frame_id"),
    )


def find_resent_frames(frames: DataFrame) -> DataFrame:
    """Return the trade frames whose text duplicates an earlier frame.

    Frames are compared by SHA-256 digest, so 32 bytes are shuffled instead of the full text.
    """
    has_trades = col("plain_text").startswith('{"data":[{') | (
        array_size(data_elements()) > 0
    )
    trade_frames = parse_texts(frames, "frame_text", envelope_schema()).filter(
        has_trades
    )
    digest = unhex(sha2("frame_text", 256)).alias("digest")
    frame_digests = materialize(
        trade_frames.select(digest, "frame_id", "connection_id").distinct()
    )
    duplicate_digests = frame_digests.groupBy("digest").count().filter("count > 1")
    duplicate_frames = materialize(
        join_hot_keys(frame_digests, duplicate_digests, ["digest"], "left_semi")
    )
    numbered_frames = Slices.of(duplicate_frames, "frame_id").running(
        duplicate_frames,
        ["digest"],
        times_sent=(F.sum, lit(1)),
        original=(F.min, struct("frame_id", "connection_id")),
    )
    return numbered_frames.filter("times_sent > 1").select(
        "frame_id",
        col("original.frame_id").alias("original_frame_id"),
        (col("times_sent") - 1).alias("copy_number"),
        (col("connection_id") == col("original.connection_id")).alias(
            "same_connection"
        ),
    )


def compute_trade_funnel(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count the trades in accepted frames by symbol and ingestion outcome.

    Each trade is counted as one of ``unsubscribed``, ``bad_time``, ``overwritten`` or ``stored``.
    """
    accepted = get_accepted_frames(
        validate_frames(frames, envelope_schema()), envelope_schema()
    )
    key_counts = (
        explode_trades(accepted, "envelope.data").groupBy("symbol", "trade_ms").count()
    )
    symbol_counts = key_counts.groupBy("symbol").agg(
        F.sum("count").alias("published"),
        F.sum(when(is_valid_epoch_ms("trade_ms"), 0).otherwise(col("count"))).alias(
            "bad_time"
        ),
        F.sum(when(is_valid_epoch_ms("trade_ms"), col("count") - 1).otherwise(0)).alias(
            "overwritten"
        ),
        count_if(is_valid_epoch_ms("trade_ms")).alias("stored"),
    )
    is_subscribed = isnotnull("subscribed_since").cast("int")
    return symbol_counts.join(
        get_first_subscriptions(subscriptions), "symbol", "left"
    ).select(
        "symbol",
        "published",
        (col("published") * (1 - is_subscribed)).alias("unsubscribed"),
        *(
            (col(outcome) * is_subscribed).alias(outcome)
            for outcome in ("bad_time", "overwritten", "stored")
        ),
    )
