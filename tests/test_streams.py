"""Tests for streaming job startup, failure handling and picking up changes at runtime."""

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from copy import deepcopy

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import wire
from tests.support.tables import (
    START_MS,
    assert_same_rows,
    timestamp_at,
    collect_column,
    append_file,
)
from tickflow.schemas.avro_schema import envelope_schema
from tickflow.settings import SettingError
from tickflow.sources.dataset import Dataset
from tickflow.sources.frames import FrameSource
from tickflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
    records_table,
)
from tickflow.streaming import aggregates, processor, trade_filters
from tickflow.streaming.consumer import Consumer
from tickflow.streaming.flow import run_flow
from tickflow.streaming.producer import start_producer
from tickflow.streaming.runner import Progress, RetryPolicy
from tickflow.tables.connector import ConnectorTradesTable
from tickflow.tables.market import Market, averages_table, trades_table
from tickflow.tables.quarantine import dead_letters_table, rejected_frames_table

TRADE = {"c": None, "p": 1.5, "s": "A", "t": START_MS, "v": 2.0}
FRAME_TEXT = json.dumps({"data": [TRADE], "type": "trade"})


@pytest.fixture
def progress(tmp_path):
    return Progress(str(tmp_path / "progress"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def make_frame_source(folder, *frame_ids):
    frames = [
        dict(frame_id=frame_id, received_at=timestamp_at(0), frame_text=FRAME_TEXT)
        for frame_id in frame_ids
    ]
    return FrameSource(append_file(folder, "feed_frames", frames))


def publish(folder, payloads_by_offset, partition=0):
    """Append records to a folder topic from a mapping of offset to payload."""
    records = [
        dict(
            partition_id=partition,
            msg_offset=offset,
            topic="trades",
            payload=payload,
            produced_at=timestamp_at(0),
        )
        for offset, payload in payloads_by_offset.items()
    ]
    return append_file(folder, "topic_records", records)


def log_trades(folder, *trades):
    """Append raw trades to the trade log from (seq, symbol, seconds into the day) tuples."""
    rows = [
        dict(
            seq=seq,
            symbol=symbol,
            price=1.0,
            volume=1.0,
            trade_ms=START_MS + 1000 * second,
            received_at=timestamp_at(second),
        )
        for seq, symbol, second in trades
    ]
    append_file(folder, "trade_log", rows)


def inject_publish_failures(monkeypatch, times):
    original_publish = FolderTopic.publish
    failures = iter(range(times))

    def flaky_publish(topic, messages):
        if next(failures, None) is not None:
            raise OSError("outage made up for the test")
        original_publish(topic, messages)

    monkeypatch.setattr(FolderTopic, "publish", flaky_publish)


def test_failed_publish_is_retried_then_replayed_on_restart(
    spark, tmp_path, monkeypatch, out, quarantine, progress
):
    producer_args = (
        spark,
        make_frame_source(tmp_path, 1, 2),
        FolderTopic(out),
        quarantine,
        progress,
    )
    retries = RetryPolicy(attempts=2, delay_seconds=0)
    inject_publish_failures(monkeypatch, times=3)
    with pytest.raises(StreamingQueryException, match="outage"):
        start_producer(*producer_args, retries=retries).awaitTermination()
    start_producer(*producer_args, retries=retries).awaitTermination()
    published = FolderTopic(out).read(spark).select("msg_offset", "msg_key", "payload")
    assert_same_rows(
        published,
        [
            dict(msg_offset=n, msg_key=None, payload=wire.encode([TRADE]))
            for n in (1, 2)
        ],
    )


def test_kafka_producer_deduplicates_frames_across_batches(
    spark, tmp_path, monkeypatch, quarantine, progress
):
    sent = []
    monkeypatch.setattr(
        KafkaTopic,
        "publish",
        lambda _, batch: sent.extend(collect_column(batch, "sequence", "sequence")),
    )
    for frame_ids in ((1, 2, 2), (2, 3)):
        source = make_frame_source(tmp_path, *frame_ids)
        start_producer(
            spark, source, KafkaTopic("unused:9092", "trades"), quarantine, progress
        ).awaitTermination()
    assert sent == [1, 2, 3]


def test_text_captures_are_published_line_by_line_in_file_order(
    spark, tmp_path, out, quarantine, progress
):
    (folder := tmp_path / "capture").mkdir()
    (folder / "frames-10.txt").write_text(FRAME_TEXT)
    (folder / "frames-9.txt").write_bytes(
        f'{FRAME_TEXT}\r\n{{"type":"ping"}}\n{FRAME_TEXT}\n'.encode()
    )
    start_producer(
        spark, FrameSource(str(folder), "text"), FolderTopic(out), quarantine, progress
    ).awaitTermination()
    offsets = collect_column(FolderTopic(out).read(spark), "msg_offset", "msg_offset")
    assert [divmod(offset, 2**32) for offset in offsets] == [(9, 0), (9, 2), (10, 0)]
    assert collect_column(
        rejected_frames_table(quarantine).read(spark), "frame_text", "frame_id"
    ) == ['{"type":"ping"}']


def test_schema_file_determines_wire_format(spark, tmp_path, out, quarantine, progress):
    reordered_schema = deepcopy(envelope_schema())
    reordered_schema["fields"].reverse()
    (schema_path := tmp_path / "type_first.avsc").write_text(
        json.dumps(reordered_schema)
    )
    (frames_path := tmp_path / "frames.json").write_text(
        json.dumps(
            {
                "frame_id": 1,
                "received_at": timestamp_at(0).isoformat(),
                "frame_text": FRAME_TEXT,
            }
        )
    )
    source = FrameSource(str(frames_path), "json")
    topic = FolderTopic(out)
    start_producer(
        spark, source, topic, quarantine, progress, schema_path=str(schema_path)
    ).awaitTermination()
    assert topic.read(spark).first().payload == wire.encode_string(
        "trade"
    ) + wire.encode_array([wire.encode_trade(TRADE)])


def test_ingest_quarantines_invalid_payloads_and_timestamps_with_position(
    spark, tmp_path, out, quarantine, progress
):
    mixed_payload = wire.encode([TRADE, {**TRADE, "t": -1}])
    topic = FolderTopic(publish(tmp_path, {1: b"\x01", 2: mixed_payload}))
    processor.start_ingest(
        spark, topic, trades_table(out), quarantine, progress
    ).awaitTermination()
    assert trades_table(out).read(spark).count() == 1
    assert_same_rows(
        dead_letters_table(quarantine).read(spark).drop("partition_id", "produced_at"),
        [
            dict(
                msg_offset=1,
                pos=-1,
                reason="undecodable",
                field_name=None,
                payload=b"\x01",
            ),
            dict(
                msg_offset=2,
                pos=1,
                reason="bad_value",
                field_name="t",
                payload=mixed_payload,
            ),
        ],
    )


def test_fail_fast_ingest_raises_on_corrupt_payload(
    spark, tmp_path, out, quarantine, progress
):
    topic = FolderTopic(publish(tmp_path, {1: b"\x01", 2: wire.encode([TRADE])}))
    with pytest.raises(StreamingQueryException, match="does not decode"):
        processor.start_ingest(
            spark, topic, trades_table(out), quarantine, progress, fail_fast=True
        ).awaitTermination()
    assert trades_table(out).read(spark).isEmpty()


def test_failed_write_stops_job_and_batch_is_replayed(
    spark, tmp_path, out, quarantine, progress
):
    topic = FolderTopic(publish(tmp_path, {1: wire.encode([TRADE])}))
    with pytest.raises(StreamingQueryException):
        processor.start_ingest(
            spark, topic, ConnectorTradesTable("absent"), quarantine, progress
        ).awaitTermination()
    processor.start_ingest(
        spark, topic, trades_table(out), quarantine, progress
    ).awaitTermination()
    assert trades_table(out).read(spark).count() == 1


def test_latest_starting_offsets_are_resolved_only_on_first_start(
    spark, tmp_path, out, progress
):
    payload = wire.encode([TRADE])
    topic = FolderTopic(publish(tmp_path, {1: payload, 2: payload}), start="latest")
    processor.start_tail(spark, topic, out, progress).awaitTermination()
    publish(tmp_path, {2: payload, 3: payload})
    publish(tmp_path, {0: payload}, partition=1)
    processor.start_tail(spark, topic, out, progress).awaitTermination()
    assert collect_column(
        processor.decoded_trades_table(out).read(spark), "msg_offset", "partition_id"
    ) == [3, 0]


def test_archive_preserves_records_and_is_readable_as_topic(
    spark, awkward_data, out, progress
):
    topic = FolderTopic(Dataset(spark, awkward_data).location("topic_records"))
    processor.start_archive(spark, topic, out, progress).awaitTermination()
    assert len(records_table(out).partitions(spark)) > 1
    assert_same_rows(FolderTopic(out).read(spark), topic.read(spark).distinct())


def test_consumer_groups_track_offsets_independently_and_log_progress(
    spark, tmp_path, out, progress, caplog
):
    topic = FolderTopic(
        publish(tmp_path, {1: wire.encode([TRADE]), 2: b'{"data":[7]}', 3: None})
    )
    for group in ("first", "second", "first"):
        with caplog.at_level("INFO", "tickflow"):
            Consumer(topic, group, out).start(
                spark, progress, count_only=True
            ).awaitTermination()
    reports = [
        message.rpartition(",")[0]
        for message in caplog.messages
        if message.startswith("group")
    ]
    assert reports == [
        f"group {group}: 2 messages, 1 errors, 1 rejected"
        for group in ("first", "second")
    ]


def test_new_subscription_is_picked_up_without_restart(spark, tmp_path, out):
    subscriptions = append_file(
        tmp_path, "subscriptions", [dict(symbol="A", subscribed_at=timestamp_at(0))]
    )
    log_trades(tmp_path, (1, "A", 1), (2, "B", 1))
    table = trade_filters.subscribed_table(out)
    progress = Progress(str(tmp_path / "progress"), interval_seconds=0.1)
    trades = Dataset(spark, str(tmp_path)).stream("trade_log")
    query = trade_filters.start_subscription_filter(
        trades, table, progress, subscriptions
    )
    try:
        query.processAllAvailable()
        append_file(
            tmp_path, "subscriptions", [dict(symbol="B", subscribed_at=timestamp_at(2))]
        )
        log_trades(tmp_path, (3, "B", 2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(table.read(spark), "seq", "seq") == [1, 3]


def test_continuous_flow_runs_both_stages_until_one_is_stopped(
    spark, tmp_path, out, quarantine
):
    market = Market(out, f"market_{uuid.uuid4().hex}")
    progress = Progress(str(tmp_path / "progress"), 0.1)
    topic = FolderTopic(str(tmp_path / "topic"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_flow,
            spark,
            make_frame_source(tmp_path, 1),
            topic,
            market,
            quarantine,
            progress,
        )
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "progress/processor/commits/0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        spark.streams.active[0].stop()
        future.result(timeout=60)
    assert not spark.streams.active
    assert market.trades.read(spark).count() == 1


def test_aggregate_table_cannot_resume_with_different_checkpoint(
    spark, tmp_path, out, progress
):
    log_trades(tmp_path, (1, "A", 0))
    trades = Dataset(spark, str(tmp_path)).stream("trade_log")
    table = aggregates.bars_table(out)
    aggregates.start_minute_bars(trades, table, progress).awaitTermination()
    with pytest.raises(SettingError, match="no saved progress"):
        aggregates.start_minute_bars(trades, table, progress.of("other"))


def test_kafka_rows_are_converted_to_topic_records(spark, empty_data):
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", "trades", 3, 7, timestamp_at(0), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    records = from_kafka_columns(kafka_df)
    assert records.dtypes == Dataset(spark, empty_data).read("topic_records").dtypes
    assert records.first()[:5] == (3, 7, "trades", b"k", b"v")
    options = KafkaTopic(
        "broker:9092", "trades", options={"minPartitions": "64"}
    ).source_options(spark)
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "trades",
        "minPartitions": "64",
    }


@pytest.mark.parametrize(
    "build",
    [
        lambda: FrameSource(""),
        lambda: FrameSource("frames", "xml"),
        lambda: FolderTopic("topic", start="yesterday"),
        lambda: KafkaTopic("", "trades"),
        lambda: KafkaTopic("broker:9092", None),
        lambda: Consumer(FolderTopic("topic"), "", "out"),
        lambda: Progress(None),
        lambda: Progress("progress", interval_seconds=0),
        lambda: Market("tables", "two words").trades,
        lambda: start_producer(
            None, FrameSource("frames"), None, "quarantine", Progress("progress")
        ),
    ],
)
def test_rejects_missing_and_invalid_settings(build):
    with pytest.raises(SettingError):
        build()
