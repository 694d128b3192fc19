"""Secondary consumer that decodes Avro and JSON messages, validates each trade and maintains counters."""

import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tickflow import filesystem
from tickflow.functions.log_lines import format_trade_line
from tickflow.operators.consumer_health import mean_seconds
from tickflow.operators.messages import (
    dead_letters,
    count_messages,
    read_messages,
    valid_trades,
)
from tickflow.schemas.avro_schema import load_schema
from tickflow.settings import require_settings
from tickflow.sources.topics import POSITION_COLUMNS, Topic
from tickflow.streaming import state
from tickflow.streaming.runner import Progress, cached
from tickflow.tables.insert_only import InsertOnlyTable
from tickflow.tables.keyed import KeyedTable
from tickflow.tables.quarantine import dead_letters_table

log = logging.getLogger(__name__)


def consumed_trades_table(location: str) -> InsertOnlyTable:
    """Define the table of valid trades read by a consumer group."""
    return InsertOnlyTable(
        location=location,
        columns="""
            partition_id bigint, msg_offset bigint, pos int, encoding string, symbol string,
            price double, volume double, trade_ms bigint, conditions array<string>,
            produced_at timestamp
        """,
        key=(*POSITION_COLUMNS, "pos"),
        time_column="produced_at",
    )


@dataclass(frozen=True)
class Consumer:
    """A consumer group for a topic. Each group has its own offsets, tables and counters.

    Attributes:
        topic: Topic to consume.
        group: Consumer group name.
        location: Base directory for the per-group tables.
        schema_path: Path to the message schema. Defaults to the bundled schema.
    """

    topic: Topic
    group: str
    location: str
    schema_path: str | None = None

    def __post_init__(self) -> None:
        require_settings(topic=self.topic, group=self.group, location=self.location)

    @property
    def trades(self) -> InsertOnlyTable:
        """The table of valid trades, with typed columns."""
        return consumed_trades_table(f"{self.location}/{self.group}/trades")

    @property
    def dead_letters(self) -> InsertOnlyTable:
        """The table of rejected payloads and trades, with their rejection reasons."""
        return dead_letters_table(f"{self.location}/{self.group}/dead_letters")

    def start(
        self,
        spark: SparkSession,
        progress: Progress,
        *,
        count_only: bool = False,
        log_lines: bool = False,
    ) -> StreamingQuery:
        """Start consuming from the group's checkpointed offsets.

        With ``count_only``, only the counters are updated. With ``log_lines``, each valid trade is also
        written exactly once as text under the group's ``lines`` directory.
        """
        schema = load_schema(self.schema_path)
        progress = progress.of(self.group)
        state.claim_table(spark, self._counters, progress)

        def process_batch(records: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            messages = read_messages(
                records, schema, has_copies=state.may_have_duplicates(batch_id)
            )
            if count_only:
                self._count(messages, batch_id, start_time)
                return
            with cached(messages):
                self.trades.insert_new(
                    valid_trades(messages, *POSITION_COLUMNS, "encoding", "produced_at")
                )
                self.dead_letters.insert_new(dead_letters(messages))
                if log_lines:
                    self._write_lines(valid_trades(messages), batch_id)
                self._count(messages, batch_id, start_time)

        records = self.topic.stream(spark, progress.checkpoint)
        return state.start_deduplicated_query(
            records, state.TOPIC_RECORD_KEY, process_batch, progress
        )

    def counters(self, spark: SparkSession) -> DataFrame:
        """Return the group's cumulative counters as one row. Counts are zero until a record is consumed."""
        totals = _aggregate_counters(self._counters.read(spark))
        return totals.withColumn(
            "mean_processing_time",
            mean_seconds("processing_time", "messages_processed"),
        )

    @property
    def _counters(self) -> KeyedTable:
        columns = """
            group_name string, messages_processed bigint, errors bigint, rejected bigint,
            valid_trades bigint, last_processed timestamp, processing_time double
        """
        return state.state_table(
            f"{self.location}/{self.group}/counters", columns, ("group_name",)
        )

    def _write_lines(self, trades: DataFrame, batch_id: int) -> None:
        """Write a batch's log lines to a temporary directory, then rename it, so that replays are idempotent."""
        spark = trades.sparkSession
        output_dir = f"{self.location}/{self.group}/lines"
        batch_dir = f"{output_dir}/batch-{batch_id}"
        temp_dir = f"{output_dir}/_unfinished-{uuid.uuid4().hex}"
        if not filesystem.exists(spark, batch_dir):
            trades.select(format_trade_line()).write.text(temp_dir)
            filesystem.move(spark, temp_dir, batch_dir)

    def _count(self, messages: DataFrame, batch_id: int, start_time: float) -> None:
        """Add a batch to the counters and log the totals. Processing time is measured per batch, not per message."""
        spark = messages.sparkSession
        counts = count_messages(messages).first().asDict()
        counts["processing_time"] = time.monotonic() - start_time
        group_key = spark.range(1, numPartitions=1).select(
            lit(self.group).alias("group_name")
        )
        stored = state.load(self._counters, group_key, batch_id).withColumn(
            "last_micros", unix_micros("last_processed")
        )
        previous = stored.first() if batch_id else None
        totals = {
            name: count + (previous[name] if previous else 0)
            for name, count in counts.items()
        }
        last_processed = current_timestamp()
        if not counts["messages_processed"]:
            last_processed = timestamp_micros(
                lit(previous and previous.last_micros).cast("bigint")
            )
        updated = group_key.withColumns(
            {
                "last_processed": last_processed,
                **{name: lit(n) for name, n in totals.items()},
            }
        )
        state.save(self._counters, updated, batch_id)
        log.info(
            "group %s: %d messages, %d errors, %d rejected, %.3fs per message",
            self.group,
            totals["messages_processed"],
            totals["errors"],
            totals["rejected"],
            totals["processing_time"] / max(1, totals["messages_processed"]),
        )


def _aggregate_counters(counters: DataFrame) -> DataFrame:
    count_columns = ("messages_processed", "errors", "rejected", "valid_trades")
    return counters.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
        F.max("last_processed").alias("last_processed"),
        coalesce(F.sum("processing_time"), lit(0.0)).alias("processing_time"),
    )
