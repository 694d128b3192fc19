"""Tests that catch-up writes each record once and scans its output tables only when a batch may duplicate stored records."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import wire
from tests.support.tables import START_MS, timestamp_at, collect_column, append_file
from tickflow.sources.dataset import SCHEMAS, create_file_stream_reader
from tickflow.sources.topics import POSITION_COLUMNS, FolderTopic, KafkaTopic
from tickflow.streaming.catch_up import batch_audit_table, run_catch_up
from tickflow.streaming.runner import Progress
from tickflow.tables.insert_only import InsertOnlyTable
from tickflow.tables.market import trades_table
from tickflow.tables.quarantine import dead_letters_table

SINGLE_TRADE_PAYLOAD = wire.encode(
    [{"c": None, "p": 1.0, "s": "A", "t": START_MS, "v": 1.0}]
)


def make_record(partition, offset, payload=None):
    return dict(
        partition_id=partition,
        msg_offset=offset,
        topic="trades",
        payload=payload,
        produced_at=timestamp_at(0),
    )


def catch_up(spark, topic, base_dir, max_records):
    """Run the catch-up job and return its batch audit and dead-letter tables."""
    trades = trades_table(f"{base_dir}/trades")
    quarantine_dir = f"{base_dir}/quarantine"
    audit_dir = f"{base_dir}/account"
    run_catch_up(
        spark,
        topic,
        trades,
        quarantine_dir,
        audit_dir,
        Progress(f"{base_dir}/progress"),
        max_records,
    )
    return batch_audit_table(audit_dir), dead_letters_table(quarantine_dir)


def test_new_backlog_does_not_scan_earlier_batches(spark, tmp_path, monkeypatch):
    records = [
        make_record(2, None),
        make_record(None, 0),
        make_record(0, 1, SINGLE_TRADE_PAYLOAD),
        make_record(1, 1, b""),
        make_record(0, 2, SINGLE_TRADE_PAYLOAD),
    ]
    topic = FolderTopic(append_file(tmp_path, "topic_records", records * 2))
    scanned_files = set()
    original_scan = InsertOnlyTable.scan

    def spy_scan(self, session, partitions):
        df = original_scan(self, session, partitions)
        scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(InsertOnlyTable, "scan", spy_scan)
    audit_table, dead_letters = catch_up(spark, topic, tmp_path, max_records=3)
    files_scanned_by_job = set(scanned_files)

    audit_df = (
        audit_table.read(spark)
        .drop("produced_at")
        .orderBy("msg_offset", "partition_id")
    )
    assert audit_df.collect() == [
        (2, None, 1, False, 0),
        (None, 0, 1, False, 0),
        (0, 1, 1, True, 1),
        (1, 1, 2, False, 0),
        (0, 2, 2, True, 1),
    ]
    assert dead_letters.read(spark).select(*POSITION_COLUMNS).orderBy(
        "msg_offset"
    ).collect() == [(2, None), (None, 0), (1, 1)]
    assert not files_scanned_by_job


@pytest.mark.parametrize("last_written", ["quarantine", "account"])
def test_failed_batch_is_retried_without_duplicates(
    spark, tmp_path, monkeypatch, last_written
):
    topic = FolderTopic(
        append_file(
            tmp_path, "topic_records", [make_record(0, offset) for offset in range(3)]
        )
    )
    original_append = InsertOnlyTable.append

    def append_then_fail(self, df):
        original_append(self, df)
        if self.location.endswith(last_written):
            raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(InsertOnlyTable, "append", append_then_fail)
        catch_up(spark, topic, tmp_path, max_records=2)
    audit_table, dead_letters = catch_up(spark, topic, tmp_path, max_records=2)
    assert collect_column(audit_table.read(spark), "batch_no", "msg_offset") == [
        1,
        1,
        2,
    ]
    assert collect_column(dead_letters.read(spark), "msg_offset", "msg_offset") == [
        0,
        1,
        2,
    ]


def test_deduplicates_across_batches_within_one_run(spark, tmp_path, monkeypatch):
    for file_number, offsets in enumerate(([0, 2, 3], [0, 1], [3, 4]), start=1):
        location = append_file(
            tmp_path / f"topic/{file_number}",
            "topic_records",
            [make_record(0, offset) for offset in offsets],
        )
        os.utime(next(Path(location).iterdir()), (file_number, file_number))
    reader = (
        create_file_stream_reader(spark, at_once=True)
        .option("maxFilesPerTrigger", 1)
        .schema(SCHEMAS["topic_records"])
    )
    monkeypatch.setattr(
        KafkaTopic, "stream", lambda *_: reader.parquet(str(tmp_path / "topic"))
    )

    audit_table, dead_letters = catch_up(
        spark, KafkaTopic("unused:9092", "trades"), tmp_path, max_records=3
    )
    assert collect_column(audit_table.read(spark), "batch_no", "msg_offset") == [
        1,
        2,
        1,
        1,
        3,
    ]
    assert collect_column(dead_letters.read(spark), "msg_offset", "msg_offset") == [
        0,
        1,
        2,
        3,
        4,
    ]
