"""Process a topic's backlog in batches with a bounded record count, keeping an audit trail of each batch."""

import logging
import math
from collections import defaultdict
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, count, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import HOUR, is_valid_epoch_ms, window_index, utc_date
from tickflow.operators.envelopes import (
    decode_records,
    extract_topic_trades,
    extract_dead_letters,
)
from tickflow.settings import require_positive
from tickflow.sources.dataset import stream_table
from tickflow.sources.topics import POSITION_COLUMNS, KafkaTopic, Topic
from tickflow.streaming.arrival import run_in_order
from tickflow.streaming.processor import to_trade_rows
from tickflow.streaming.runner import Progress, cached, for_each_batch
from tickflow.tables.epochs import get_batch_precedence, with_batch_time
from tickflow.tables.insert_only import InsertOnlyTable
from tickflow.tables.keyed import KeyedTable
from tickflow.tables.quarantine import dead_letters_table

log = logging.getLogger(__name__)

MAX_RECORDS = 10_000_000


def batch_audit_table(location: str) -> InsertOnlyTable:
    """Define the audit table of each record's batch number, decode status and valid trade count."""
    columns = """
        partition_id bigint, msg_offset bigint, batch_no bigint, decoded boolean, trade_count int,
        produced_at timestamp
    """
    return InsertOnlyTable(
        location=location,
        columns=columns,
        key=POSITION_COLUMNS,
        time_column="produced_at",
    )


def run_catch_up(
    spark: SparkSession,
    topic: Topic,
    table: KeyedTable,
    quarantine: str,
    account: str,
    progress: Progress,
    max_records: int = MAX_RECORDS,
) -> None:
    """Upsert the topic's trades from the earliest offsets, reading at most ``max_records`` records per batch."""
    require_positive(max_records=max_records)
    query_args = (table, progress, quarantine, account)
    if isinstance(topic, KafkaTopic):
        rate_limited_topic = replace(
            topic,
            start="earliest",
            options={"maxOffsetsPerTrigger": str(max_records), **topic.options},
        )
        _start_query(
            rate_limited_topic.stream(spark, progress.checkpoint), *query_args
        ).awaitTermination()
    else:
        backlog = topic.unexpired(
            stream_table(spark, "topic_records", topic.location, at_once=True)
        )
        run_in_order(
            _start_query,
            backlog,
            ["msg_offset", "partition_id"],
            *query_args,
            max_rows=max_records,
        )


def _start_query(
    records: DataFrame,
    table: KeyedTable,
    progress: Progress,
    quarantine: str,
    account: str,
) -> StreamingQuery:
    """Start the query, checking the dead-letter and audit tables only for batches that may contain duplicates.

    A record may be a duplicate if either table held its produced date at startup, or this run has passed its offset.
    """
    spark = records.sparkSession
    quarantine_table = dead_letters_table(quarantine)
    audit_table = batch_audit_table(account)
    table.create(spark)
    trade_count = coalesce(
        array_size(F.filter("envelope.data", lambda trade: is_valid_epoch_ms(trade.t))),
        lit(0),
    )
    existing_dates = {
        partition.day
        for partition in quarantine_table.partitions(spark)
        + audit_table.partitions(spark)
    }
    max_seen_offsets = defaultdict(lambda: -math.inf)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(decode_records(batch)) as decoded:
            table.upsert(
                to_trade_rows(
                    extract_topic_trades(decoded), get_batch_precedence(table, batch)
                )
            )
            offset_ranges, may_have_duplicates = (
                _collect_offset_ranges(decoded, existing_dates),
                False,
            )
            for row in offset_ranges:
                if row.first_offset is not None:
                    may_have_duplicates |= (
                        row.on_stored_days > 0
                        or row.first_offset <= max_seen_offsets[row.partition_id]
                    )
                    max_seen_offsets[row.partition_id] = max(
                        max_seen_offsets[row.partition_id], row.last_offset
                    )
            scan_times = None if may_have_duplicates else decoded.limit(0)
            quarantine_table.insert_new(extract_dead_letters(decoded), scan_times)
            audit_columns = {
                "batch_no": lit(batch_id + 1),
                "decoded": isnotnull("envelope"),
                "trade_count": trade_count,
            }
            audit_table.insert_new(
                _repartition_by_hour(
                    decoded.withColumns(audit_columns).select(*audit_table.schema.names)
                ),
                scan_times,
            )
            log.info(
                "batch %d took %d records",
                batch_id + 1,
                sum(row.records for row in offset_ranges),
            )

    return for_each_batch(with_batch_time(records), process_batch, progress)


def _collect_offset_ranges(records: DataFrame, existing_dates: set[date]) -> list[Row]:
    """Collect the batch's offset range and record counts for each topic partition."""
    offset_ranges = records.groupBy("partition_id").agg(
        count("*").alias("records"),
        count_if(utc_date("produced_at").isin(existing_dates)).alias("on_stored_days"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    return offset_ranges.collect()


def _repartition_by_hour(audit_rows: DataFrame) -> DataFrame:
    """Rebalance rows by hour to avoid every task writing a small file to every hourly partition."""
    return audit_rows.withColumn("hour", window_index("produced_at", HOUR)).hint(
        "rebalance", "hour"
    )
