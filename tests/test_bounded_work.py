"""Tests that backlogs, hot clients, large files and long histories are processed in bounded chunks."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.support import wire
from tests.support.tables import (
    START_MS,
    assert_same_rows,
    timestamp_at,
    collect_column,
    append_file,
    make_df,
    explain_plan,
    read_rows,
    collect_rows,
)
from tickflow.cli import main
from tickflow.operators import sequential
from tickflow.operators.throttle import RateLimit, throttle
from tickflow.plans import estimation, monitoring, runs, streams
from tickflow.session import temporary_settings
from tickflow.sources.dataset import BATCH_BYTES_SETTING
from tickflow.sources.frames import FrameSource
from tickflow.sources.topics import FolderTopic, KafkaTopic
from tickflow.streaming import aggregates, consumer, processor, state
from tickflow.streaming.runner import Progress, for_each_batch
from tickflow.tables.folder import FolderTable
from tickflow.tables.market import trades_table
from tickflow.tables.quarantine import dead_letters_table


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_timely_averages, "trade_log"),
        (streams.stream_price_alerts, "trade_log"),
        (streams.stream_throttle_requests, "api_requests"),
        (estimation.score_trade_anomalies, "trade_log"),
    ],
)
def test_unordered_backlog_is_processed_in_order_across_batches(
    spark, sample_data, tmp_path, monkeypatch, query, table
):
    expected = collect_rows(query(spark, sample_data))
    rows = read_rows(sample_data, table)
    random.Random(1).shuffle(rows)
    file_bytes = sum(
        file.stat().st_size
        for file in Path(append_file(tmp_path, table, rows[::2])).iterdir()
    )
    append_file(tmp_path, table, rows[1::2])
    append_file(tmp_path, "stored_trades", read_rows(sample_data, "stored_trades"))
    stateful_streams = []
    start_stream = aggregates.for_each_update
    monkeypatch.setattr(
        aggregates,
        "for_each_update",
        lambda *args: stateful_streams.append(start_stream(*args))
        or stateful_streams[0],
    )
    monkeypatch.setattr(runs, "job_folder", lambda *_: str(tmp_path / "run"))

    with temporary_settings(spark, {BATCH_BYTES_SETTING: str(file_bytes // 2)}):
        assert_same_rows(query(spark, str(tmp_path)), expected)

    assert (tmp_path / "run/checkpoint/commits/2").exists()
    for stream in stateful_streams:
        assert (
            max(batch.stateOperators[0].numRowsTotal for batch in stream.recentProgress)
            < len(rows) / 2
        )


def test_throttle_bounds_task_size_for_continuously_active_client(
    spark, small_slices, monkeypatch
):
    seconds = np.random.default_rng(1).integers(0, 3, 15_000).cumsum()
    requests = [
        dict(request_id=n, client_id=1, requested_at=timestamp_at(int(second)))
        for n, second in enumerate(seconds)
    ]
    requests += [
        dict(request_id=-n, client_id=None, requested_at=timestamp_at(n * 4000))
        for n in (1, 3)
    ]
    state_sizes = []
    original_relay = sequential._relay

    def spy_relay(summaries, key, n_slices, process_chunk):
        def spy_process_chunk(df):
            state_sizes.append(df.agg(F.sum(size("state"))).first()[0])
            return process_chunk(df)

        return original_relay(summaries, key, n_slices, spy_process_chunk)

    monkeypatch.setattr(sequential, "_relay", spy_relay)
    in_window = collect_column(
        throttle(make_df(spark, "api_requests", requests)), "in_window", "request_id"
    )
    assert in_window == [0, 0, *RateLimit().decide(seconds[:0], seconds * 10**6)]
    assert max(state_sizes) < len(requests) / 3


def test_commit_metrics_decode_topic_before_slicing(spark, awkward_data, small_slices):
    assert "payload" not in explain_plan(
        monitoring.metrics_at_commits(spark, awkward_data)
    )


@pytest.mark.parametrize("split_bytes", ["700", "1m"])
def test_capture_frame_ids_are_independent_of_file_splits(spark, tmp_path, split_bytes):
    lines = ["x" * (number % 40) for number in range(500)]
    (capture_dir := tmp_path / "capture").mkdir()
    (capture_dir / "frames-3.txt").write_text("\n".join(lines))
    source = FrameSource(str(capture_dir), "text")
    frames = []

    def collect_frames(batch_df, _):
        frames.extend(
            source.frames(batch_df).select("frame_id", "frame_text").collect()
        )

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        for_each_batch(
            source.stream(spark), collect_frames, Progress(str(tmp_path / "progress"))
        ).awaitTermination()
    assert sorted(frames) == list(enumerate(lines, start=3 * 2**32))


def test_consumer_deduplicates_later_batch_in_one_pass(spark, tmp_path, monkeypatch):
    payload = b'{"data":[{"p":1,"s":"A","t":1,"v":2}],"type":"trade"}'
    plans = []
    original_read_messages = consumer.read_messages

    def spy_read_messages(records_df, *args, **kwargs):
        plans.append(
            explain_plan(
                original_read_messages(
                    spark.createDataFrame([], records_df.schema), *args, **kwargs
                )
            )
        )
        return original_read_messages(records_df, *args, **kwargs)

    monkeypatch.setattr(consumer, "read_messages", spy_read_messages)
    for offsets in ([0, 0, 1], [1, 2, 2, 3]):
        records = [
            dict(
                partition_id=0,
                msg_offset=n,
                payload=payload,
                produced_at=timestamp_at(n),
            )
            for n in offsets
        ]
        topic = FolderTopic(append_file(tmp_path, "topic_records", records))
        group = consumer.Consumer(topic, "audit", str(tmp_path / "groups"))
        group.start(spark, Progress(str(tmp_path / "progress"))).awaitTermination()
    assert collect_column(group.trades.read(spark), "msg_offset", "msg_offset") == [
        0,
        1,
        2,
        3,
    ]
    assert group.counters(spark).first().messages_processed == 4
    assert ["Exchange" in plan for plan in plans] == [True, False]


def test_resumed_ingest_computes_dead_letters_once(spark, tmp_path, monkeypatch):
    # Synthetic invalid payloads: null, empty, and a trade dated before 1970.
    invalid_payload, valid_payload = (
        wire.encode([{"c": None, "p": 1.0, "s": "A", "t": ms, "v": 1.0}])
        for ms in (-1, START_MS)
    )
    payloads = [None, b"", invalid_payload, valid_payload]
    plans = []
    original_scan_near = FolderTable.scan_near
    table = trades_table(str(tmp_path / "trades"))
    quarantine_dir = str(tmp_path / "quarantine")

    def spy_scan_near(self, df):
        plans.append(explain_plan(df))
        return original_scan_near(self, df)

    monkeypatch.setattr(FolderTable, "scan_near", spy_scan_near)
    for offsets in ([0, 0, 1], [1, 2, 2, 3], []):
        records = [
            dict(
                partition_id=0,
                msg_offset=n,
                payload=payloads[n],
                produced_at=timestamp_at(n),
            )
            for n in offsets
        ]
        topic = FolderTopic(append_file(tmp_path, "topic_records", records))
        processor.start_ingest(
            spark, topic, table, quarantine_dir, Progress(str(tmp_path / "progress"))
        ).awaitTermination()
    dead_letters_df = dead_letters_table(quarantine_dir).read(spark)
    assert collect_column(dead_letters_df, "reason", "msg_offset") == [
        "undecodable",
        "undecodable",
        "bad_value",
    ]
    assert collect_column(table.read(spark), "source_offset", "symbol") == [3]
    assert plans and not any(
        "Generate" in plan or "Aggregate" in plan for plan in plans
    )


def test_kafka_options_are_forwarded_and_batches_are_bounded_by_default(
    spark, tmp_path, monkeypatch
):
    def raise_with_options(topic, session, _checkpoint):
        raise LookupError(topic.stream_options(session))

    monkeypatch.setattr(KafkaTopic, "stream", raise_with_options)
    command = f"archive --kafka-servers unused:9092 --output {tmp_path} --checkpoint {tmp_path} --kafka-options".split()
    with pytest.raises(
        LookupError,
        match=r"'maxOffsetsPerTrigger': '\d{6,}'.*'kafka.client.id': 'side'",
    ):
        main([*command, '{"kafka.client.id": "side"}'])
    with pytest.raises(
        LookupError, match="'maxOffsetsPerTrigger': '9'.*'failOnDataLoss': 'false'"
    ):
        main([*command, '{"maxOffsetsPerTrigger": 9, "failOnDataLoss": false}'])
