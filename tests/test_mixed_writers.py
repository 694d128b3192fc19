"""Streaming and batch jobs alternate writes to the same table without losing updates."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import wire
from tests.support.tables import START_MS, timestamp_at, append_file, write_dataset
from tests.test_restarts import inject_crash_before_commit
from tickflow.plans import ingestion, streams
from tickflow.sources.topics import FolderTopic
from tickflow.streaming.aggregates import start_topic_averages
from tickflow.streaming.processor import start_ingest
from tickflow.tables.market import averages_table


def publish(folder, price):
    """Publish a trade with a fixed symbol and timestamp, using its price as the offset."""
    payload = wire.encode(
        [{"c": None, "p": float(price), "s": "A", "t": START_MS, "v": 1.0}]
    )
    record = dict(
        partition_id=0,
        msg_offset=price,
        topic="trades",
        payload=payload,
        produced_at=timestamp_at(0),
    )
    return FolderTopic(append_file(folder, "topic_records", [record]))


def make_trade_log_row(price, received_at):
    return dict(
        seq=price,
        symbol="A",
        price=float(price),
        volume=1.0,
        trade_ms=START_MS,
        received_at=received_at,
    )


def run_until_crash(start_query, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        inject_crash_before_commit(patch)
        start_query().awaitTermination()


def test_trade_with_future_event_time_is_not_late(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, {"trade_log": [make_trade_log_row(1, timestamp_at(-3600))]}
    )
    assert streams.stream_timely_averages(spark, data_dir).first().trade_count == 1


def test_path_based_streams_leave_no_catalog_namespace(spark, empty_data):
    databases_before = spark.catalog.listDatabases()
    for query in (
        ingestion.ingest_trade_stream,
        ingestion.latest_feed_trades,
        streams.stream_running_averages,
    ):
        query(spark, empty_data)
    assert spark.catalog.listDatabases() == databases_before
