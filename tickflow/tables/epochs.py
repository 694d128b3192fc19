"""Last-write-wins ordering of merges and streaming batches in the trades table.

Each merge starts an epoch, identified by its start time. A merge takes precedence over all earlier
writes, and batches that start later take precedence over it. Within an epoch, topic position breaks ties.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_micros

from tickflow import filesystem
from tickflow.tables.keyed import KeyedTable
from tickflow.tables.market import Precedence


def current_time_micros() -> int:
    """Return the current Unix time in microseconds."""
    return time.time_ns() // 1000


def begin_merge_epoch(spark: SparkSession, table: KeyedTable) -> int:
    """Record a new merge epoch and return its precedence."""
    epoch = max(
        [
            current_time_micros(),
            *(previous_epoch + 2 for previous_epoch in _list_epochs(spark, table)),
        ]
    )
    filesystem.make_folder(spark, f"{table.location}/_epochs/{epoch}")
    return epoch


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_micros``, the time the micro-batch was first planned. Spark reuses it on replay."""
    return stream.withColumn("batch_micros", unix_micros(current_timestamp()))


def get_batch_precedence(table: KeyedTable, batch_df: DataFrame) -> int:
    """Return the precedence of a micro-batch. Requires the column added by :func:`with_batch_time`."""
    epochs = _list_epochs(batch_df.sparkSession, table)
    time_row = batch_df.select("batch_micros").first() if epochs else None
    return max(
        (epoch + 1 for epoch in epochs if time_row and epoch <= time_row[0]),
        default=Precedence.STREAMED,
    )


def _list_epochs(spark: SparkSession, table: KeyedTable) -> list[int]:
    return list(map(int, filesystem.find(spark, f"{table.location}/_epochs", "*")))
