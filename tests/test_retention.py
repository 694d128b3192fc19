"""Tests for folder topic retention: time and size limits, idempotency, failure recovery and reader visibility."""

import random
from pathlib import Path

import pytest

from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    append_file,
    read_rows,
)
from tickflow.cli import main
from tickflow.settings import SettingError
from tickflow.sources.topics import FolderTopic, records_table
from tickflow.streaming.catch_up import batch_audit_table, run_catch_up
from tickflow.streaming.processor import start_archive
from tickflow.streaming.runner import Progress
from tickflow.tables.market import trades_table
from tickflow.tables.retention import Retention, expire_records, find_expired_files


def make_record(offset, hour, size=1, partition=0):
    payload = None if size is None else b"x" * size
    return dict(
        partition_id=partition,
        msg_offset=offset,
        topic="t",
        payload=payload,
        produced_at=timestamp_at(3600 * hour),
    )


def expected_report(records, policy, current_hour):
    cutoff = timestamp_at(3600 * (current_hour - policy.hours))
    for partition in {row["partition_id"] for row in records}:
        rows = [row for row in records if row["partition_id"] == partition]
        sizes, start = [len(row["payload"] or b"") for row in rows], 0
        while start < len(rows) and (
            rows[start]["produced_at"] < cutoff
            or sum(sizes[start:]) > policy.partition_bytes
        ):
            start += 1
        yield dict(
            partition_id=partition,
            start_offset=(
                rows[start]["msg_offset"]
                if rows[start:]
                else rows[-1]["msg_offset"] + 1
            ),
            expired_records=start,
            expired_bytes=sum(sizes[:start]),
            kept_records=len(rows) - start,
            kept_bytes=sum(sizes[start:]),
            oldest_kept_at=min(
                (row["produced_at"] for row in rows[start:]), default=None
            ),
        )


@pytest.fixture
def topic(tmp_path):
    """Create two topic files: one of old records, and one where offset 4 is exactly a day older than the newest."""
    append_file(
        tmp_path,
        "topic_records",
        [make_record(1, 0), make_record(2, 1), make_record(9, 2, partition=1)],
    )
    return FolderTopic(
        append_file(
            tmp_path,
            "topic_records",
            [
                make_record(3, 5),
                make_record(4, 6),
                make_record(5, 0),
                make_record(7, 30),
            ],
        )
    )


def test_time_and_size_retention_matches_reference_and_is_idempotent(
    spark, tmp_path, small_slices
):
    rng = random.Random(5)
    policy = Retention(hours=10, partition_bytes=400)
    records = [
        make_record(
            3 * step,
            step / 10 + rng.uniform(-3, 3),
            rng.choice((None, 0, size)),
            partition,
        )
        for partition, (count, size) in enumerate([(300, 1), (300, 50), (20, 1)])
        for step in range(count)
    ]
    records += [
        make_record(0, 30, 400, partition=3),
        make_record(0, 30, 401, partition=4),
    ]
    topic = FolderTopic(
        append_file(tmp_path, "topic_records", records + rng.sample(records, 200))
    )
    expected = list(expected_report(records, policy, 30))
    assert_same_rows(
        expire_records(spark, topic, policy, timestamp_at(3600 * 30)), expected
    )
    rerun_report = expire_records(spark, topic, policy, timestamp_at(3600 * 30))
    assert_same_rows(
        rerun_report,
        (dict(row, expired_records=0, expired_bytes=0) for row in expected),
    )


def test_readers_skip_expired_records_even_after_retention_is_extended(
    spark, topic, tmp_path
):
    expire_records(spark, topic)
    expire_records(spark, topic, Retention(hours=100))
    archive_path = f"{tmp_path}/archive"
    audit_path = f"{tmp_path}/account"
    start_archive(
        spark, topic, archive_path, Progress(f"{tmp_path}/archiving")
    ).awaitTermination()
    trades = trades_table(f"{tmp_path}/trades")
    run_catch_up(
        spark,
        topic,
        trades,
        f"{tmp_path}/quarantine",
        audit_path,
        Progress(f"{tmp_path}/catching-up"),
    )
    for source in (topic, records_table(archive_path), batch_audit_table(audit_path)):
        assert collect_column(source.read(spark), "msg_offset", "msg_offset") == [
            4,
            5,
            7,
        ]


def test_rerun_completes_partially_failed_expiry_without_data_loss(
    spark, topic, monkeypatch
):
    original_start_at = FolderTopic.start_at

    def fail_after_one_partition(self, offsets):
        original_start_at(self, offsets.filter("partition_id = 0"))
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FolderTopic, "start_at", fail_after_one_partition)
        expire_records(spark, topic)
    assert collect_column(topic.read(spark), "msg_offset", "msg_offset") == [4, 5, 7, 9]
    assert collect_column(
        expire_records(spark, topic), "expired_records", "partition_id"
    ) == [0, 1]


def test_expire_command_lists_fully_expired_files_without_deleting_them(
    spark, topic, tmp_path, capsys
):
    assert find_expired_files(spark, topic).isEmpty()
    main(
        [
            "expire",
            "--topic-folder",
            topic.location,
            "--present",
            timestamp_at(3600 * 7).isoformat(),
            "--retention-hours",
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    [expired_file] = (
        file for file in Path(topic.location).glob("*.parquet") if file.name in stdout
    )
    assert collect_column(
        spark.read.parquet(str(expired_file)), "msg_offset", "msg_offset"
    ) == [1, 2, 9]
    assert len(read_rows(str(tmp_path), "topic_records")) == 7


def test_rejects_single_file_topic(spark, topic):
    with pytest.raises(SettingError, match="folder"):
        expire_records(
            spark, FolderTopic(str(next(Path(topic.location).glob("*.parquet"))))
        )
