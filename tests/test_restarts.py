"""Every streaming job produces the same tables in one batch as across several batches with restarts and a crash."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tests.support import awkward
from tests.support.tables import assert_same_rows, append_file, collect_rows
from tickflow.models.anomalies import save_profiles
from tickflow.sources.dataset import Dataset
from tickflow.sources.frames import FrameSource
from tickflow.sources.topics import FolderTopic, records_table
from tickflow.streaming import (
    aggregates,
    audit,
    processor,
    sequential,
    state,
    trade_filters,
)
from tickflow.streaming.consumer import Consumer
from tickflow.streaming.delivery import start_delivery
from tickflow.streaming.flow import run_flow
from tickflow.streaming.runner import Progress
from tickflow.tables.connector import ExternalStore
from tickflow.tables.market import AVERAGES, Market, averages_table, trades_table
from tickflow.tables.quarantine import dead_letters_table, rejected_frames_table

NUM_INPUT_BATCHES = 3
PER_RUN_COLUMNS = (
    "batch_id",
    "ingest_timestamp",
    "last_processed",
    "processing_time",
    "mean_processing_time",
)


@dataclass(frozen=True)
class Job:
    """A callable that runs a job to completion and returns its output tables, plus any required input sort column."""

    run: Callable[[Dataset, str, Progress], list[DataFrame]]
    ordered_by: str | None = None


def flow(data, out, progress):
    topic = FolderTopic(f"{out}/topic")
    market = Market(f"{out}/market", f"flow_{Path(out).parent.name}")
    frames = FrameSource(data.location("feed_frames"))
    subscriptions = data.location("subscriptions")
    run_flow(
        data.spark, frames, topic, market, out, progress, subscriptions=subscriptions
    )
    tables = (
        topic,
        market.trades,
        rejected_frames_table(f"{out}/frames"),
        dead_letters_table(f"{out}/records"),
    )
    return [table.read(data.spark) for table in tables]


def get_topic(data):
    return FolderTopic(data.location("topic_records"))


def ingest(data, out, progress):
    table = trades_table(f"{out}/trades")
    processor.start_ingest(
        data.spark, get_topic(data), table, f"{out}/bad", progress
    ).awaitTermination()
    return [table.read(data.spark), dead_letters_table(f"{out}/bad").read(data.spark)]


def consume(data, out, progress):
    consumer = Consumer(get_topic(data), "group", out)
    consumer.start(data.spark, progress, log_lines=True).awaitTermination()
    tables = [
        table.read(data.spark) for table in (consumer.trades, consumer.dead_letters)
    ]
    lines = data.spark.read.text(f"{out}/group/lines", recursiveFileLookup=True)
    return [*tables, lines, consumer.counters(data.spark)]


def delivery(data, out, progress):
    store = ExternalStore("parquet", {"path": out})
    start_delivery(data.spark, get_topic(data), store, progress).awaitTermination()
    return [
        store.read(data.spark, AVERAGES),
        store.read(data.spark, "trades").select("symbol", "trade_timestamp"),
    ]


def tail(data, out, progress):
    processor.start_tail(data.spark, get_topic(data), out, progress).awaitTermination()
    return [processor.decoded_trades_table(out).read(data.spark)]


def archive(data, out, progress):
    processor.start_archive(
        data.spark, get_topic(data), out, progress
    ).awaitTermination()
    return [records_table(out).read(data.spark)]


def topic_averages(data, out, progress):
    aggregates.start_topic_averages(
        data.spark, get_topic(data), averages_table(out), progress
    ).awaitTermination()
    return [averages_table(out).read(data.spark)]


def overdue(data, out, progress):
    streams = data.stream("topic_records"), data.stream("consumer_log")
    audit.start_audit(
        *streams, audit.overdue_table(out), progress, "audit"
    ).awaitTermination()
    return [audit.overdue_table(out).read(data.spark)]


def make_stream_runner(
    source, start_query, table_factory, get_extra_args=lambda data: ()
):
    def run(data, out, progress):
        start_query(
            data.stream(source), table_factory(out), progress, *get_extra_args(data)
        ).awaitTermination()
        return [table_factory(out).read(data.spark)]

    return run


def profiles(data):
    location = f"{data.folder}/profiles"
    if not Path(location).exists():
        save_profiles(data.read("stored_trades"), location)
    return [location]


def subscriptions(data):
    return [data.location("subscriptions")]


JOBS = {
    "flow": Job(flow),
    "ingest": Job(ingest),
    "consume": Job(consume),
    "delivery": Job(delivery),
    "tail": Job(tail),
    "archive": Job(archive),
    "topic_averages": Job(topic_averages),
    "overdue": Job(overdue),
    "sliding_averages": Job(
        make_stream_runner(
            "trade_log", aggregates.start_sliding_averages, averages_table
        )
    ),
    "timely_averages": Job(
        make_stream_runner(
            "trade_log", aggregates.start_timely_averages, averages_table
        ),
        "received_at",
    ),
    "bars": Job(
        make_stream_runner(
            "trade_log", aggregates.start_minute_bars, aggregates.bars_table
        )
    ),
    "bursts": Job(
        make_stream_runner(
            "trade_log", aggregates.start_bursts, aggregates.bursts_table
        )
    ),
    "ticker": Job(
        make_stream_runner(
            "trade_log", aggregates.start_ticker, aggregates.ticker_table
        )
    ),
    "deduplication": Job(
        make_stream_runner(
            "trade_log", trade_filters.start_deduplication, trade_filters.lossless_table
        )
    ),
    "subscribed": Job(
        make_stream_runner(
            "trade_log",
            trade_filters.start_subscription_filter,
            trade_filters.subscribed_table,
            subscriptions,
        )
    ),
    "alerts": Job(
        make_stream_runner(
            "trade_log", sequential.start_alerts, sequential.alerts_table
        ),
        "seq",
    ),
    "anomalies": Job(
        make_stream_runner(
            "trade_log",
            sequential.start_anomaly_scores,
            sequential.scores_table,
            profiles,
        ),
        "seq",
    ),
    "throttle": Job(
        make_stream_runner(
            "api_requests", sequential.start_throttle, sequential.decisions_table
        ),
        "request_id",
    ),
}


def append_input_batch(folder, tables, batch_index, num_batches, sort_column):
    """Append one batch to each streaming source table, along with duplicates of some earlier rows."""
    for name, rows in tables.items():
        if name in ("subscriptions", "stored_trades"):
            append_file(folder, name, [] if batch_index else rows)
            continue
        if sort_column in rows[0]:
            rows = sorted(rows, key=lambda row: row[sort_column])
        start = len(rows) * batch_index // num_batches
        end = len(rows) * (batch_index + 1) // num_batches
        append_file(folder, name, rows[start:end] + rows[:start:4])


def inject_crash_before_commit(patch):
    """Make a micro-batch fail after its writes finish but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch, batch_id):
            process_batch(batch, batch_id)
            raise OSError("crash made up for the test")

        return original_foreach_batch(writer, process_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_batching_restarts_and_crash(
    spark, tmp_path, monkeypatch, name
):
    job = JOBS[name]
    tables = awkward.generate_dataset(seed=2)
    monkeypatch.setattr(state, "COMPACT_EVERY_BATCHES", 1)

    def run_job(folder):
        return job.run(
            Dataset(spark, str(folder)),
            str(folder / "out"),
            Progress(str(folder / "progress")),
        )

    append_input_batch(tmp_path / "whole", tables, 0, 1, job.ordered_by)
    expected_tables = run_job(tmp_path / "whole")
    for batch_index in range(NUM_INPUT_BATCHES):
        append_input_batch(
            tmp_path / "parts", tables, batch_index, NUM_INPUT_BATCHES, job.ordered_by
        )
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made up"
            ):
                inject_crash_before_commit(patch)
                run_job(tmp_path / "parts")
        else:
            actual_tables = run_job(tmp_path / "parts")

    for actual, expected in zip(actual_tables, expected_tables, strict=True):
        expected = collect_rows(expected.drop(*PER_RUN_COLUMNS))
        assert expected
        assert_same_rows(actual.drop(*PER_RUN_COLUMNS), expected)
