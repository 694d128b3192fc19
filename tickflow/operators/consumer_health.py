"""Consumer group health for a topic: committed offsets, lag and processing metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    unix_micros,
    when,
)

from tickflow.functions.columns import null_as_false
from tickflow.functions.numbers import finite_or_zero
from tickflow.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    window_index,
    add_seconds,
)
from tickflow.operators.delays import compute_delay_percentiles
from tickflow.operators.joins import join_hot_keys
from tickflow.operators.messages import classify_messages, read_messages
from tickflow.operators.ordered import Slices
from tickflow.sources.topics import POSITION_COLUMNS
from tickflow.workspace import materialize

_CONSUMER_KEYS = ["group_name", "partition_id"]
_GROUP_BUCKETS = 8


def get_committed_offsets(log: DataFrame, records: DataFrame) -> DataFrame:
    """Return the resume offset for each consumer group and topic partition; null if it never committed.

    The result is materialized so the planner knows its size when joining it to the records.
    """
    commit_order = when(col("did_commit"), struct("processed_at", "log_id"))
    commits = log.groupBy(*_CONSUMER_KEYS).agg(
        (max_by("msg_offset", commit_order) + 1).alias("saved_position")
    )
    # Salted cross join of groups and partitions. Groups are hashed into buckets and every partition
    # is replicated to each bucket, so neither side has to fit on a single node.
    groups = log.select(
        "group_name", pmod(F.hash("group_name"), lit(_GROUP_BUCKETS)).alias("lane")
    )
    buckets = explode(lit(list(range(_GROUP_BUCKETS))))
    partitions = records.select("partition_id").distinct().withColumn("lane", buckets)
    group_partitions = groups.distinct().join(partitions, "lane").drop("lane")
    return materialize(group_partitions.join(commits, _CONSUMER_KEYS, "left"))


def find_unread_records(log: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records each group would read on restarting from its committed offsets."""
    record_sizes = records.select(
        *POSITION_COLUMNS, octet_length("payload").alias("payload_bytes")
    ).distinct()
    unread = record_sizes.join(
        get_committed_offsets(log, records), "partition_id"
    ).filter(_is_pending())
    return unread.select(
        "group_name", *POSITION_COLUMNS, "saved_position", "payload_bytes"
    )


def compute_consumer_lag(
    log: DataFrame, records: DataFrame, retention_seconds: int = DAY
) -> DataFrame:
    """Compute consumer lag and the number of unread records past retention, per group and partition."""
    max_produced_at = records.agg(F.max("produced_at")).scalar()
    record_times = records.select(*POSITION_COLUMNS, "produced_at").distinct()
    record_times = record_times.withColumn(
        "expired", add_seconds("produced_at", retention_seconds) < max_produced_at
    )
    end_offset = F.max("msg_offset") + 1
    return (
        record_times.join(get_committed_offsets(log, records), "partition_id")
        .groupBy(*_CONSUMER_KEYS, "saved_position")
        .agg(
            end_offset.alias("end_offset"),
            greatest(
                end_offset - greatest("saved_position", F.min("msg_offset")), lit(0)
            ).alias("offset_lag"),
            count_if(_is_pending()).alias("pending_records"),
            F.min(when(_is_pending(), col("produced_at"))).alias("oldest_pending_at"),
            count_if(_is_pending() & col("expired")).alias("overdue_records"),
        )
    )


def compute_consumer_delays(log: DataFrame, records: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay until a record is first processed, per group and hour produced."""
    first_events = log.groupBy("group_name", *POSITION_COLUMNS).agg(
        F.min("processed_at").alias("processed_at")
    )
    processed = first_events.join(
        records.select(*POSITION_COLUMNS, "produced_at").distinct(),
        ["msg_offset", "partition_id"],
    )
    hourly = processed.withColumn("hour_start", floor_time("produced_at", HOUR))
    return compute_delay_percentiles(
        hourly,
        ["group_name", "hour_start"],
        "produced_at",
        "processed_at",
        "record_count",
    )


def find_reprocessed_records(log: DataFrame) -> DataFrame:
    """Return the records a group processed more than once, with the time spent reprocessing them."""
    events = _get_processing_events(
        log, "group_name", *POSITION_COLUMNS, "processed_at"
    )
    record_keys = ["msg_offset", "partition_id", "group_name"]
    event_counts = events.groupBy(*record_keys).agg(
        count("*").alias("handlings"),
        F.min(struct("processed_at", "log_id"))["log_id"].alias("first_id"),
    )
    reprocessed = join_hot_keys(
        events, event_counts.filter("handlings > 1"), record_keys
    )
    return reprocessed.groupBy("group_name", *POSITION_COLUMNS, "handlings").agg(
        F.min("processed_at").alias("first_at"),
        F.max("processed_at").alias("last_at"),
        F.sum(when(col("log_id") != col("first_id"), col("seconds"))).alias(
            "wasted_seconds"
        ),
    )


def summarize_processing_times(log: DataFrame) -> DataFrame:
    """Return the event count and the total and mean processing time per group, plus a grand total row."""
    group_stats = (
        _get_processing_events(log, "group_name", "processed_at")
        .groupBy("group_name")
        .agg(
            count("*").alias("handled"),
            F.max("processed_at").alias("last_processed"),
            F.sum("seconds").alias("processing_time"),
        )
    )
    grand_total = group_stats.agg(
        lit("*"),
        coalesce(F.sum("handled"), lit(0)),
        F.max("last_processed"),
        coalesce(F.sum("processing_time"), lit(0.0)),
    )
    summary = group_stats.select(lit(False).alias("is_total"), "*").union(
        grand_total.select(lit(True), "*")
    )
    mean = mean_seconds("processing_time", "handled")
    return summary.withColumns(
        {"mean_seconds": mean, "mean_text": format_string("%.3fs", mean)}
    )


def compute_commit_metrics(log: DataFrame, records: DataFrame) -> DataFrame:
    """Reconstruct the cumulative per-partition counters that each group reports on commit.

    Only events for records accepted as messages are counted. A message with any invalid trade is one error.
    """
    statuses = (
        classify_messages(read_messages(records))
        .filter("status != 'rejected'")
        .select(*POSITION_COLUMNS, "status")
    )
    events = _get_processing_events(
        log, "group_name", *POSITION_COLUMNS, "processed_at", "did_commit"
    )
    events_with_status = materialize(
        join_hot_keys(events, statuses, ["msg_offset", "partition_id"], "left")
    )
    is_message = isnotnull("status")
    running_totals = Slices.of(log, unix_micros("processed_at"), "log_id").running(
        events_with_status,
        _CONSUMER_KEYS,
        messages_processed=(F.sum, is_message.cast("int")),
        errors=(F.sum, null_as_false(col("status") == "failed").cast("int")),
        seconds=(F.sum, when(is_message, col("seconds")).otherwise(0.0)),
    )
    mean = mean_seconds("seconds", "messages_processed").alias("mean_seconds")
    return running_totals.filter("did_commit").select(
        "log_id", *_CONSUMER_KEYS, "messages_processed", "errors", mean
    )


def mean_seconds(duration_col: str, count_col: str) -> Column:
    """Return the mean duration per message, or 0 if there are no messages."""
    return col(duration_col) / greatest(count_col, lit(1))


def downsample_processing_events(log: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Keep each record's first and last processing time per window of ``tolerance_seconds``.

    If any event is within the tolerance of a given timestamp, so is one of the retained events.
    A record that is retried indefinitely therefore produces only a few rows.
    """
    periods = log.groupBy(
        *POSITION_COLUMNS, window_index("processed_at", tolerance_seconds)
    ).agg(
        array_distinct(array(F.min("processed_at"), F.max("processed_at"))).alias(
            "times"
        )
    )
    return periods.select(*POSITION_COLUMNS, explode("times").alias("processed_at"))


def match_processing_events(
    records: DataFrame, events: DataFrame, tolerance_seconds: int, how: str
) -> DataFrame:
    """Semi- or anti-join records to their processing events within the tolerance of ``produced_at``."""
    events = events.withColumnsRenamed(
        {name: f"handled_{name}" for name in POSITION_COLUMNS}
    )
    same_record = [col(name) == col(f"handled_{name}") for name in POSITION_COLUMNS]
    within_tolerance = (
        F.abs(micros_between("produced_at", "processed_at"))
        <= tolerance_seconds * MICROS_PER_SECOND
    )
    return records.join(events, [*same_record, within_tolerance], how)


def _get_processing_events(log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated log rows with the given columns and the duration in ``seconds`` (0 if not finite)."""
    return log.select(
        "log_id", *columns, finite_or_zero("duration_s").alias("seconds")
    ).distinct()


def _is_pending() -> Column:
    return isnull("saved_position") | (col("msg_offset") >= col("saved_position"))
