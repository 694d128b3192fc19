"""Topic health metrics: offset gaps and throughput."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    octet_length,
)

from tickflow.functions.times import HOUR, floor_time, utc_date
from tickflow.operators.envelopes import decode_records
from tickflow.operators.ordered import Slices
from tickflow.sources.topics import POSITION_COLUMNS


def payload_bytes() -> Column:
    """Return a record's payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length("payload"), lit(0)).cast("bigint")


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each partition."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "below": lag("msg_offset").over(window),
            "before_at": lag("produced_at").over(window),
        }

    slices = Slices.of(records, "msg_offset")
    offsets = slices.uncrowded(records.select(*POSITION_COLUMNS, "produced_at"))
    lagged = slices.neighbours(offsets, ["partition_id"], 1, build_lag_columns)
    return lagged.filter(col("below") + 1 < col("msg_offset")).select(
        "partition_id",
        (col("below") + 1).alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        (col("msg_offset") - 1 - col("below")).alias("missing_count"),
        "before_at",
        col("produced_at").alias("after_at"),
    )


def compute_throughput(records: DataFrame) -> DataFrame:
    """Compute record, byte and trade counts and peak records per second, by partition and hour."""
    per_second = (
        decode_records(records)
        .groupBy("partition_id", floor_time("produced_at", 1).alias("second"))
        .agg(
            count("*").alias("records"),
            F.sum(payload_bytes()).alias("bytes"),
            F.max(payload_bytes()).alias("largest"),
            count("envelope").alias("decoded"),
            F.sum(coalesce(array_size("envelope.data"), lit(0))).alias("trades"),
        )
    )
    per_hour = per_second.groupBy(
        "partition_id", floor_time("second", HOUR).alias("hour_start")
    ).agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("largest").alias("largest_payload"),
        F.sum("decoded").alias("avro_records"),
        F.sum("trades").alias("trade_count"),
        F.max("records").alias("peak_per_second"),
    )
    hourly_total = F.sum("record_count").over(Window.partitionBy("hour_start"))
    return per_hour.withColumn("hour_share", col("record_count") / hourly_total)


def build_archive_manifest(records: DataFrame) -> DataFrame:
    """Summarise already deduplicated records per date and partition, to verify an archive against its topic."""
    return records.groupBy(
        utc_date("produced_at").alias("produced_date"), "partition_id"
    ).agg(
        count("*").alias("record_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(payload_bytes()).alias("payload_bytes"),
        count_if(isnull("payload")).alias("null_payloads"),
    )
