"""Table-backed state for streaming queries.

Duplicates can arrive days apart and late trades are never dropped, so no watermark could safely
evict state from a state store. The history is stored in time-partitioned tables instead, and each
batch reads only the time ranges it covers. Every state row records the ID of the batch that wrote
it, and a batch depends only on state with lower IDs, which makes replays idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from tickflow import filesystem
from tickflow.settings import SettingError
from tickflow.sources.topics import POSITION_COLUMNS
from tickflow.streaming.runner import BatchHandler, Progress, cached, for_each_batch
from tickflow.tables.compaction import compact
from tickflow.tables.folder import FolderTable
from tickflow.tables.keyed import KeyedTable

COMPACT_EVERY_BATCHES = 100


@dataclass(frozen=True)
class DeduplicationKey:
    """Integer key columns that identify duplicates, and a timestamp column that is equal across them."""

    key: tuple[str, ...]
    time_column: str


LOGGED_TRADE_KEY = DeduplicationKey(("seq",), "received_at")
TOPIC_RECORD_KEY = DeduplicationKey(POSITION_COLUMNS, "produced_at")
API_REQUEST_KEY = DeduplicationKey(("request_id",), "requested_at")
FEED_FRAME_KEY = DeduplicationKey(("frame_id",), "received_at")


def ledger_table(identity: DeduplicationKey, checkpoint: str) -> FolderTable:
    """Return the table definition for the keys already processed by the query with this checkpoint."""
    key_ddl = ", ".join(f"{name} bigint" for name in identity.key)
    return FolderTable(
        location=f"{checkpoint}/seen",
        columns=f"{key_ddl}, {identity.time_column} timestamp, batch_id bigint",
        key=identity.key,
        time_column=identity.time_column,
    )


def start_deduplicated_query(
    stream: DataFrame,
    identity: DeduplicationKey,
    handle: BatchHandler,
    progress: Progress,
) -> StreamingQuery:
    """Start a query with ``handle`` wrapped in :func:`with_deduplication`."""
    return for_each_batch(
        stream, with_deduplication(identity, handle, progress), progress
    )


def with_deduplication(
    identity: DeduplicationKey, handle: BatchHandler, progress: Progress
) -> BatchHandler:
    """Wrap a handler so that it receives only rows not seen in earlier batches.

    The first batch has no history to deduplicate against and is passed through unchanged, so the
    handler must tolerate duplicates within that batch.
    """
    ledger = ledger_table(identity, progress.checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if may_have_duplicates(batch_id):
            handle(batch_df, batch_id)
        else:
            seen_df = (
                ledger.scan_near(batch_df)
                .filter(col("batch_id") < batch_id)
                .select(*identity.key)
                .distinct()
            )
            with cached(
                ledger.join_by_key(
                    batch_df.dropDuplicates(list(identity.key)), seen_df, "left_anti"
                )
            ) as new_df:
                handle(new_df, batch_id)
        ledger.append(batch_df.withColumn("batch_id", lit(batch_id)))

    return process_batch


def may_have_duplicates(batch_id: int) -> bool:
    """Return whether this batch bypasses :func:`with_deduplication`. All other batches have unique keys."""
    return batch_id == 0


def state_table(
    location: str, columns: str, key: tuple[str, ...], **table_options: object
) -> KeyedTable:
    """Return the definition of a keyed table whose rows are versioned by batch ID."""
    return KeyedTable(
        location=location,
        columns=f"{columns}, batch_id bigint",
        key=key,
        version=("batch_id",),
        **table_options,
    )


def claim_table(spark: SparkSession, table: KeyedTable, progress: Progress) -> None:
    """Create a query's table if it does not exist.

    Raises ``SettingError`` if the table has data but the checkpoint has no offsets, since that data
    must have come from another query.
    """
    if table.partitions(spark) and not filesystem.exists(
        spark, f"{progress.checkpoint}/offsets"
    ):
        raise SettingError(
            f"{table.location} has rows, but {progress.checkpoint} has no saved progress; "
            "use the checkpoint that wrote them or an empty table"
        )
    table.create(spark)


def load(table: KeyedTable, keys_df: DataFrame, batch_id: int) -> DataFrame:
    """Read the latest state written before ``batch_id`` for the given keys."""
    return table.lookup(keys_df, col("batch_id") < batch_id).drop("batch_id")


def save(table: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    """Upsert the state changed by a batch. Expects at most one row per key.

    Tables without a time column are fully scanned by every batch, so they are compacted
    periodically. Compaction is skipped for a replayed batch, which still needs the earlier versions.
    """
    spark = rows.sparkSession
    compaction_due = (
        table.time_column is None and (batch_id + 1) % COMPACT_EVERY_BATCHES == 0
    )
    if (
        compaction_due
        and table.versions(spark).filter(col("batch_id") == batch_id).isEmpty()
    ):
        compact(spark, table)
    table.upsert(rows.withColumn("batch_id", lit(batch_id)))


@contextmanager
def merged_with_stored(
    table: KeyedTable,
    parts: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> Iterator[DataFrame]:
    """Merge a batch's partial aggregates with the stored aggregates for the same keys.

    A replayed batch skips the keys it has already saved.
    """
    if not table.partitions(parts.sparkSession):
        yield parts
        return
    with cached(parts):
        stored_df = table.lookup(parts).select(
            *parts.columns, (col("batch_id") >= batch_id).alias("saved")
        )
        combined_df = parts.withColumn("saved", lit(False)).union(stored_df)
        unsaved_df = combined_df.withColumn(
            "saved", bool_or("saved").over(Window.partitionBy(*table.key))
        ).filter("NOT saved")
        yield merge(unsaved_df.drop("saved"))
