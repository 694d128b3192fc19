"""End-to-end CLI tests, from ingesting captured frames to querying the results."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from tests.support import brute_force
from tests.support.awkward import PRIMARY_SYMBOL
from tests.support.tables import assert_same_rows
from tickflow.cli import main
from tickflow.schemas.avro_schema import envelope_schema


@pytest.fixture
def run(spark, awkward_data, tmp_path, monkeypatch, capsys):
    """Set paths via environment variables and provide a function that runs a command and returns its stdout."""
    inputs = (
        "trade_log",
        "stored_trades",
        "envelopes",
        "consumer_log",
        "subscriptions",
    )
    tables = {name: name for name in inputs} | dict(
        frames="feed_frames", requests="api_requests"
    )
    for option, table in (tables | dict(topic_folder="topic_records")).items():
        monkeypatch.setenv(
            f"TICKFLOW_{option.upper()}", f"{awkward_data}/{table}.parquet"
        )
    for option in ("tables", "checkpoint", "quarantine", "profiles"):
        monkeypatch.setenv(f"TICKFLOW_{option.upper()}", str(tmp_path / option))
    monkeypatch.setenv("TICKFLOW_NAMESPACE", f"market_{uuid.uuid4().hex}")

    def run_command(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_ingested_frames_can_be_queried_and_exported(run, awkward_data, tmp_path):
    run("flow", "--topic-folder", tmp_path / "topic")
    run("export", "--output", tmp_path / "exported")
    exported = pq.read_table(tmp_path / "exported")
    rows = exported.drop_columns(["uuid", "ingest_timestamp"]).to_pylist()
    assert_same_rows(rows, brute_force.feed_to_table(awkward_data))

    latest_trade = max(
        (row for row in exported.to_pylist() if row["symbol"] == PRIMARY_SYMBOL),
        key=lambda r: r["trade_timestamp"],
    )
    assert latest_trade["uuid"] in run("latest")
    assert PRIMARY_SYMBOL in run("trade", "--uuid", latest_trade["uuid"].upper())
    assert latest_trade["uuid"] in run(
        "history",
        "--symbol",
        PRIMARY_SYMBOL,
        "--since",
        "2025-01-01",
        "--until",
        "9999-12-31T23:59",
    )


def test_maintenance_commands_share_one_table_location(run, tmp_path):
    for command in (
        "set-up",
        "load",
        "merge",
        "backfill",
        "learn-profiles",
        "timely-averages",
    ):
        run(command)
    assert run("repair-averages") != "corrected 0 windows\n"
    run("refresh-averages")
    assert "trade_date=2025-03-04/generation=0" in run("compact")
    assert run("compact") == ""
    run(
        "anomalies", "--checkpoint", tmp_path / "other", "--output", tmp_path / "scores"
    )
    assert list((tmp_path / "scores").rglob("*.parquet"))


@pytest.mark.parametrize(
    "command",
    [
        "produce --topic-folder",
        "ingest --tables",
        "averages --tables",
        "consume --group g --output",
        "audit --group audit --output",
        *(
            f"{name} --output"
            for name in "tail archive sliding-averages bars bursts ticker".split()
        ),
        *(
            f"{name} --output"
            for name in "deduplicate subscribed alerts throttle catch-up".split()
        ),
    ],
)
def test_streaming_commands_write_output(run, tmp_path, command):
    run(*command.split(), tmp_path / "result")
    assert list((tmp_path / "result").rglob("*.parquet"))


def test_store_is_configured_by_format_and_options(run, tmp_path):
    run(
        "deliver",
        "--store-format",
        "json",
        "--store-options",
        json.dumps({"path": str(tmp_path / "store")}),
    )
    assert len(list((tmp_path / "store").glob("*/delivery=0"))) == 2


def test_schema_versions_are_loaded_from_directory(run, tmp_path):
    (tmp_path / "1.avsc").write_text(json.dumps(envelope_schema()))
    run(
        "ingest-versions",
        "--schema-registry",
        tmp_path,
        "--output",
        tmp_path / "result",
    )
    assert list((tmp_path / "result").rglob("*.parquet"))


def test_queries_are_listed_and_run_by_name(run, awkward_data):
    assert "offset_gaps" in run("queries")
    assert "first_missing" in run(
        "query", "--name", "offset_gaps", "--data", awkward_data
    )


@pytest.mark.parametrize(
    "command",
    [
        "consume --output out",
        "archive --output out --kafka-servers broker:9092",
        "query --name absent --data data",
    ],
)
def test_invalid_settings_exit_with_usage_error(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(*command.split())
