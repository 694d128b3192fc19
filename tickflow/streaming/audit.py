"""Streaming reconciliation of topic records against a consumer's processing log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import MINUTE
from tickflow.operators.consumer_health import (
    downsample_processing_events,
    match_processing_events,
)
from tickflow.settings import require_settings
from tickflow.sources.topics import POSITION_COLUMNS
from tickflow.streaming import state
from tickflow.streaming.runner import Progress, cached, for_each_batch
from tickflow.tables.folder import FolderTable
from tickflow.tables.keyed import KeyedTable


def overdue_table(location: str) -> KeyedTable:
    """Define the table of records that were not processed in time."""
    columns = (
        "partition_id bigint, msg_offset bigint, produced_at timestamp, cleared boolean"
    )
    return state.state_table(
        location,
        columns,
        POSITION_COLUMNS,
        time_column="produced_at",
        deleted="cleared",
    )


def start_audit(
    records: DataFrame,
    consumer_log: DataFrame,
    table: KeyedTable,
    progress: Progress,
    group: str,
    tolerance_seconds: int = MINUTE,
) -> StreamingQuery:
    """Maintain an :func:`overdue_table` of records that ``group`` did not process within ``tolerance_seconds``.

    A record with no matching processing event is flagged immediately, and cleared if a match
    arrives later. Unlike a watermarked stream-stream join, this tolerates unbounded lag in either stream.
    """
    require_settings(group=group)
    state.claim_table(records.sparkSession, table, progress)
    history_table = FolderTable(
        location=f"{progress.checkpoint}/handlings",
        columns="partition_id bigint, msg_offset bigint, processed_at timestamp",
        key=POSITION_COLUMNS,
        time_column="processed_at",
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        produced = events.filter(isnotnull("produced_at")).drop("processed_at")
        with cached(
            downsample_processing_events(
                events.filter(isnotnull("processed_at")), tolerance_seconds
            )
        ) as processed:
            prior_events = history_table.scan_near(
                produced.withColumnRenamed("produced_at", "processed_at"),
                tolerance_seconds,
            )
            unmatched = match_processing_events(
                produced.distinct(),
                processed.union(prior_events),
                tolerance_seconds,
                "left_anti",
            )
            versions = table.scan_near(
                processed.withColumnRenamed("processed_at", "produced_at"),
                tolerance_seconds,
            )
            overdue = table.resolve(versions.filter(col("batch_id") < batch_id)).select(
                *unmatched.columns
            )
            cleared = match_processing_events(
                overdue, processed, tolerance_seconds, "left_semi"
            )
            changes = unmatched.withColumn("cleared", lit(False)).union(
                cleared.withColumn("cleared", lit(True))
            )
            state.save(table, changes, batch_id)
            history_table.append(processed)

    processing_events = consumer_log.filter(col("group_name") == group).select(
        *POSITION_COLUMNS, "processed_at"
    )
    events = records.select(*POSITION_COLUMNS, "produced_at").unionByName(
        processing_events, allowMissingColumns=True
    )
    return for_each_batch(events, process_batch, progress)
