"""Tests for job side outputs and for precision and serialization edge cases."""

import pytest

from tests.support.tables import START_MS, timestamp_at, make_df, write_dataset
from tickflow.cli import main
from tickflow.operators.messages import read_messages, valid_trades
from tickflow.plans import conversion, ingestion, monitoring, runs
from tickflow.sources.topics import FolderTopic


@pytest.fixture
def run_folder(tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "job_folder", lambda *_: str(tmp_path))
    return tmp_path


@pytest.mark.parametrize(
    ("query", "folder", "name"),
    [
        (conversion.format_trades, "lines", "log_line"),
        (conversion.topic_to_json, "json", "json_text"),
        (ingestion.log_consumed_trades, "side-consumer/lines/batch-0", "log_line"),
    ],
)
def test_written_lines_match_returned_rows(
    spark, awkward_data, run_folder, query, folder, name
):
    returned = "".join(f"{row[name]}\n" for row in query(spark, awkward_data).collect())
    written = b"".join(
        file.read_bytes() for file in (run_folder / folder).glob("part-*")
    ).decode()
    assert returned and sorted(written.split("\n")) == sorted(returned.split("\n"))


def test_accepted_envelopes_are_published_to_topic(spark, awkward_data, run_folder):
    accepted = (
        conversion.encode_envelopes(spark, awkward_data)
        .filter("accepted")
        .drop("accepted")
        .collect()
    )
    published = (
        FolderTopic(str(run_folder / "topic"))
        .read(spark)
        .select("msg_offset", "payload")
        .collect()
    )
    assert accepted and sorted(
        (offset, payload.hex()) for offset, payload in published
    ) == sorted(accepted)


def test_small_loss_keeps_precision_when_retained_value_is_large(spark, tmp_path):
    trade = dict(symbol="A", trade_ms=START_MS)
    log_entry = dict(
        group_name="g", partition_id=0, msg_offset=0, processed_at=timestamp_at(0)
    )
    tables = {
        "trade_log": [dict(trade, seq=1, volume=1e-4), dict(trade, seq=2, volume=1e13)],
        "consumer_log": [
            dict(log_entry, log_id=1, duration_s=1e13),
            dict(log_entry, log_id=2, duration_s=1e-4),
        ],
    }
    data_dir = write_dataset(tmp_path, tables)
    assert monitoring.overwrite_loss(spark, data_dir).first().lost_volume == 1e-4
    assert (
        monitoring.reprocessed_messages(spark, data_dir).first().wasted_seconds == 1e-4
    )


def test_nested_symbol_is_serialized_with_sorted_keys_and_no_trailing_zeros(spark):
    payload = b'{"data":[{"s":{"b":[7.0,1.50],"a":2},"p":1,"v":1,"t":1}]}'
    records = make_df(
        spark, "topic_records", [dict(partition_id=0, msg_offset=0, payload=payload)]
    )
    assert valid_trades(read_messages(records)).first().symbol == '{"a":2,"b":[7,1.5]}'


def test_cassandra_ddl_declares_trades_primary_key(capsys):
    main(["store-definitions", "--cassandra-keyspace", "market"])
    assert (
        "ingest_timestamp timestamp, PRIMARY KEY (symbol, trade_timestamp))"
        in capsys.readouterr().out
    )
