"""Time- and size-based retention for a topic directory.

As on a broker, records expire from the head of a partition by advancing its start offset.
No files are rewritten or deleted, so a failure at any point cannot lose records that should be retained.
:func:`find_expired_files` lists the files that the directory's owner can safely delete.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    unix_micros,
    when,
)

from tickflow.functions.times import HOUR, MICROS_PER_SECOND
from tickflow.operators.ordered import Slices
from tickflow.operators.topic_health import payload_bytes
from tickflow.settings import require_positive
from tickflow.sources.dataset import read_table
from tickflow.sources.topics import POSITION_COLUMNS, FolderTopic
from tickflow.workspace import materialize


@dataclass(frozen=True)
class Retention:
    """Per-partition limits on the age of the first record and the total payload size in bytes."""

    hours: float = 24
    partition_bytes: int = 1024**3

    def __post_init__(self) -> None:
        require_positive(
            retention_hours=self.hours, retention_bytes=self.partition_bytes
        )


def expire_records(
    spark: SparkSession,
    topic: FolderTopic,
    policy: Retention = Retention(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply the retention policy and return per-partition statistics on expired and retained records.

    Each partition's start offset moves to the lowest offset that meets both limits, or past the last
    record if none does. Later records are retained regardless of age, and duplicates count once.
    ``as_of`` defaults to the topic's latest record timestamp. Idempotent for a given ``as_of`` time.
    """
    sizes_df = materialize(_get_record_sizes(topic.read(spark)))
    as_of_expr = unix_micros(lit(as_of) if as_of else F.max("produced_at"))
    topic.start_at(
        _compute_start_offsets(
            sizes_df, policy, sizes_df.agg(as_of_expr).first()[0] or 0
        )
    )

    offsets_df = materialize(topic.start_offsets(spark))
    expired_df = sizes_df.join(offsets_df, "partition_id").filter(
        col("msg_offset") < col("start_offset")
    )
    expired_stats_df = expired_df.groupBy("partition_id").agg(
        count("*").alias("expired_records"), F.sum("size").alias("expired_bytes")
    )
    retained_stats_df = (
        _get_record_sizes(topic.read(spark))
        .groupBy("partition_id")
        .agg(
            count("*").alias("kept_records"),
            F.sum("size").alias("kept_bytes"),
            F.min("produced_at").alias("oldest_kept_at"),
        )
    )
    return (
        offsets_df.join(expired_stats_df, "partition_id", "left")
        .join(retained_stats_df, "partition_id", "left")
        .fillna(0)
    )


def find_expired_files(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Return the URIs of topic files that contain only expired records, in a ``file`` column."""
    records_df = read_table(spark, "topic_records", topic.location)
    positions_df = records_df.select(
        *POSITION_COLUMNS, col("_metadata.file_path").alias("file")
    )
    return (
        positions_df.select("file")
        .distinct()
        .subtract(topic.unexpired(positions_df).select("file").distinct())
    )


def _get_record_sizes(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        *POSITION_COLUMNS, "produced_at", payload_bytes().alias("size")
    ).distinct()


def _compute_start_offsets(
    sizes_df: DataFrame, policy: Retention, as_of_micros: int
) -> DataFrame:
    """Compute start offsets using a reverse cumulative sum of sizes, sliced by offset to handle partition skew."""
    descending_slices = Slices.of(sizes_df, bitwise_not("msg_offset"))
    cumulative_df = descending_slices.running(
        sizes_df, ["partition_id"], tail_bytes=(F.sum, "size")
    )
    is_recent = unix_micros("produced_at") >= as_of_micros - round(
        policy.hours * HOUR * MICROS_PER_SECOND
    )
    min_offset = F.min(
        when(
            is_recent & (col("tail_bytes") <= policy.partition_bytes), col("msg_offset")
        )
    )
    return cumulative_df.groupBy("partition_id").agg(
        coalesce(min_offset, F.max("msg_offset") + 1).alias("start_offset")
    )
