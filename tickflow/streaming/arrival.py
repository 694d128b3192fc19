"""Run order-sensitive streaming jobs in arrival order, using bounded micro-batches.

Backlog files may be out of order, so a first stage sorts new input into a staging directory of
ordered files. The job then streams from that directory, checkpointing after every few files.
"""

import re
import time
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow import filesystem
from tickflow.session import PARQUET_TIMESTAMP_CONFIG, temporary_settings
from tickflow.sources.dataset import get_batch_bytes, create_file_stream_reader
from tickflow.streaming.runner import Progress, for_each_batch, run_stages
from tickflow.tables.folder import FolderTable

# Deliberately overestimates the size of a trade or request, so that several files fit in one micro-batch.
_BYTES_PER_ROW = 128
_MIN_ROWS_PER_FILE = 10_000


def run_in_order(
    start_query: Callable[..., StreamingQuery],
    source_stream: DataFrame,
    sort_columns: str | list[str],
    table: FolderTable,
    progress: Progress,
    *settings: object,
    max_rows: int | None = None,
) -> None:
    """Sort ``source_stream`` by ``sort_columns`` and run ``start_query(stream, table, progress, *settings)`` on it.

    Blocks until the query terminates. ``source_stream`` must deliver its entire backlog in one batch.
    The sorted copy is stored in the job's checkpoint directory. Micro-batches are limited by size in
    bytes or, if ``max_rows`` is set, to that many rows, deduplicated on ``sort_columns``.
    """
    spark = source_stream.sparkSession
    sorted_dir = f"{progress.checkpoint}/sorted"
    filesystem.make_folder(spark, sorted_dir)
    sort_columns = [sort_columns] if isinstance(sort_columns, str) else sort_columns
    reader, rows_per_file = (
        create_file_stream_reader(spark),
        get_batch_bytes(spark) // _BYTES_PER_ROW + 1,
    )
    if max_rows:
        files_per_trigger = min(
            spark.sparkContext.defaultParallelism, max_rows // _MIN_ROWS_PER_FILE + 1
        )
        reader, rows_per_file = (
            create_file_stream_reader(spark, at_once=True).option(
                "maxFilesPerTrigger", files_per_trigger
            ),
            max_rows // files_per_trigger,
        )

    def write_sorted_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitioned_df = batch_df.repartitionByRange(*sort_columns)
        sorted_df = (
            partitioned_df.dropDuplicates(sort_columns) if max_rows else partitioned_df
        ).sortWithinPartitions(*sort_columns)
        _write_in_order(sorted_df, sorted_dir, batch_id, rows_per_file)

    run_stages(
        progress,
        partial(
            for_each_batch, source_stream, write_sorted_batch, progress.of("sorting")
        ),
        partial(
            start_query,
            reader.schema(source_stream.schema).parquet(sorted_dir),
            table,
            progress,
            *settings,
        ),
    )


def _write_in_order(
    df: DataFrame, output_dir: str, batch_id: int, rows_per_file: int
) -> None:
    """Write files with modification times in row order, since the file source reads the oldest files first."""
    spark = df.sparkSession
    batch_dir = f"{output_dir}/batch-{batch_id}"
    if filesystem.exists(spark, batch_dir):
        return
    temp_dir = f"{output_dir}/_unfinished-{uuid.uuid4().hex}"
    started_ms = time.time_ns() // 10**6
    with temporary_settings(spark, PARQUET_TIMESTAMP_CONFIG):
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(temp_dir)
    file_names = sorted(
        filesystem.find(spark, temp_dir, "part-*"), key=_parse_part_numbers
    )
    for index, name in enumerate(file_names):
        filesystem.set_modification_time(
            spark, f"{temp_dir}/{name}", started_ms + index
        )
    # Wait so that the next batch's files get later modification times than these.
    time.sleep(max(0.0, (started_ms + len(file_names)) / 1000 - time.time()))
    filesystem.move(spark, temp_dir, batch_dir)


def _parse_part_numbers(name: str) -> tuple[int, int]:
    partition_id, file_index = re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()
    return int(partition_id), int(file_index)
