"""Helpers for running checkpointed micro-batch streaming queries."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickflow.session import temporary_settings
from tickflow.settings import require_settings, require_positive

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query.

    Without ``interval_seconds``, the query processes all available data and then stops.
    """

    checkpoint: str
    interval_seconds: float | None = None

    def __post_init__(self) -> None:
        require_settings(checkpoint=self.checkpoint)
        if self.interval_seconds is not None:
            require_positive(interval_seconds=self.interval_seconds)

    def of(self, name: str) -> "Progress":
        """Return a copy that uses the subdirectory ``name``, for queries that share a checkpoint root."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of write attempts before the job fails, and the delay between them."""

    attempts: int = 5
    delay_seconds: float = 2.0

    def __post_init__(self) -> None:
        require_positive(attempts=self.attempts)

    def run(self, write: Callable[[], None]) -> None:
        """Call ``write`` with retries, propagating the error if the final attempt fails."""
        for attempt in range(1, self.attempts):
            try:
                return write()
            except (Py4JJavaError, PySparkException, OSError) as error:
                log.warning(
                    "write failed on attempt %d of %d: %s",
                    attempt,
                    self.attempts,
                    error,
                )
                time.sleep(self.delay_seconds)
        return write()


def for_each_batch(
    stream: DataFrame, handle: BatchHandler, progress: Progress
) -> StreamingQuery:
    """Start a query that calls ``handle`` on every micro-batch.

    If ``handle`` raises, the query fails and replays the same batch with the same batch ID on
    restart. Handlers must therefore be idempotent.
    """
    return _start_query(stream.writeStream.foreachBatch(handle), progress)


def for_each_update(
    aggregates: DataFrame, handle: BatchHandler, progress: Progress
) -> StreamingQuery:
    """Start a stateful query in update mode that passes each micro-batch's changed rows to ``handle``.

    Each state store partition costs one commit per batch, so the number of shuffle partitions
    defaults to one per core unless the session sets it explicitly.
    """
    spark = aggregates.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = spark.conf.get(conf_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with temporary_settings(spark, {conf_key: num_partitions}):
        return _start_query(
            aggregates.writeStream.outputMode("update").foreachBatch(handle), progress
        )


def run_stages(
    progress: Progress, *query_factories: Callable[[], StreamingQuery]
) -> None:
    """Run a pipeline of streaming queries, each consuming the output of the previous one.

    Without a trigger interval, the queries run sequentially to completion. With one, they run
    concurrently until any query stops or fails, at which point the others are stopped.
    """
    queries = []
    try:
        for start_query in query_factories:
            queries.append(start_query())
            if progress.interval_seconds is None:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def _start_query(writer: DataStreamWriter, progress: Progress) -> StreamingQuery:
    if progress.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(progress.interval_seconds * 1000)} milliseconds"
        )
    return writer.start(checkpointLocation=progress.checkpoint)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes. Partitions lost with an executor are recomputed."""
    # Let AQE coalesce cached shuffle partitions; otherwise a small batch writes one file per partition.
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with temporary_settings(rows.sparkSession, {conf_key: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
