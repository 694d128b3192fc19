"""Tests for upserts, idempotent inserts, compaction, the catalog and batch jobs on the market tables."""

import uuid
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support.tables import (
    START_MS,
    assert_same_rows,
    timestamp_at,
    collect_column,
    make_df,
    collect_rows,
)
from tickflow.operators.averages import with_lateness
from tickflow.operators.trades import build_table_rows
from tickflow.session import temporary_settings
from tickflow.settings import SettingError
from tickflow.sources.dataset import Dataset
from tickflow.streaming.trade_filters import lossless_table
from tickflow.tables.connector import ConnectorTradesTable
from tickflow.tables.market import (
    TRADE_COLUMNS,
    Market,
    Precedence,
    averages_table,
    trades_table,
)

DAY_MS = 86_400_000


@pytest.fixture
def table(tmp_path):
    return trades_table(str(tmp_path / "trades"))


@pytest.fixture
def market(tmp_path):
    return Market(str(tmp_path / "it's the market"), f"market_{uuid.uuid4().hex}")


@pytest.fixture
def data(spark, awkward_data):
    return Dataset(spark, awkward_data)


def make_streamed_trades(spark, *trades):
    """Build trade rows for one symbol from (offset, milliseconds since START_MS, price) tuples."""
    records = [
        dict(seq=seq, symbol="A", trade_ms=START_MS + ms, price=price)
        for seq, ms, price in trades
    ]
    return build_table_rows(
        make_df(spark, "trade_log", records),
        source=lit("t"),
        precedence=Precedence.STREAMED,
        offset="seq",
    )


def list_parquet_files(table):
    return set(Path(table.location).rglob("*.parquet"))


def test_upsert_keeps_highest_offset_and_is_idempotent(spark, table):
    table.upsert(make_streamed_trades(spark, (3, 0, 12.0), (4, DAY_MS, 7.0)))
    table.upsert(make_streamed_trades(spark, (1, 0, 10.0), (2, 0, 11.0)))
    rows_before_replay = collect_rows(table.read(spark))
    table.upsert(make_streamed_trades(spark, (1, 0, 10.0), (3, 0, 12.0)))
    assert collect_column(table.read(spark), "price", "trade_timestamp") == [12.0, 7.0]
    assert_same_rows(table.read(spark), rows_before_replay)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_upsert_preserves_existing_files(spark, table, ansi):
    table.upsert(make_streamed_trades(spark, (1, 0, 10.0)))
    files_before = list_parquet_files(table)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        table.upsert(make_streamed_trades(spark, (2, 0, None)))
    assert files_before < list_parquet_files(table)
    assert collect_column(table.read(spark), "price", "trade_timestamp") == [None]


def test_find_excludes_superseded_ids(spark, table):
    table.upsert(make_streamed_trades(spark, (1, 0, 10.0)))
    table.upsert(make_streamed_trades(spark, (2, 0, 11.0)))
    superseded_id, current_id = collect_column(
        table.versions(spark), "uuid", "source_offset"
    )
    assert table.find(spark, "uuid", superseded_id).isEmpty()
    assert table.find(spark, "uuid", current_id).first().price == 11.0


def test_range_read_prunes_date_partitions(spark, table):
    table.upsert(
        make_streamed_trades(
            spark, (1, -1, 1.0), (2, 0, 2.0), (3, 5000, 3.0), (4, DAY_MS, 4.0)
        )
    )
    result_df = table.read_between(spark, timestamp_at(0), timestamp_at(5))
    assert collect_column(result_df, "price", "price") == [2.0]
    assert all("trade_date=2025-03-04" in path for path in result_df.inputFiles())


def test_insert_deduplicates_against_affected_date_partitions_only(spark, tmp_path):
    table = lossless_table(str(tmp_path))
    hourly_records = [
        dict(seq=hour, received_at=timestamp_at(hour * 3600)) for hour in range(96)
    ]
    table.insert_new(make_df(spark, "trade_log", hourly_records[::2]))
    overlapping_df = make_df(spark, "trade_log", hourly_records[:60])
    assert not any(
        "2025-03-07" in path for path in table.scan_near(overlapping_df).inputFiles()
    )
    table.insert_new(overlapping_df)
    assert collect_column(table.read(spark), "seq", "seq") == [
        *range(60),
        *range(60, 96, 2),
    ]


def test_uncommitted_files_from_killed_application_are_ignored(spark, tmp_path):
    table = lossless_table(str(tmp_path))
    trades_df = make_df(spark, "trade_log", [dict(seq=1, received_at=timestamp_at(0))])
    lossless_table(
        str(tmp_path / "_temporary/0/task_202503040000_0001_m_000000")
    ).insert_new(trades_df)
    table.insert_new(trades_df)
    assert table.read(spark).count() == 1


def test_batch_scan_prunes_change_partitions_for_other_hours(spark, tmp_path):
    table = lossless_table(str(tmp_path))
    batches = [
        make_df(
            spark, "trade_log", [dict(seq=hour, received_at=timestamp_at(hour * 3600))]
        )
        for hour in range(4)
    ]
    for batch_df in batches:
        table.insert_new(batch_df)
    scanned_partitions = {
        Path(path).parent.name for path in table.scan_near(batches[2]).inputFiles()
    }
    assert scanned_partitions == {"layer=base", "layer=changes-02h"}


def test_rejects_table_name_registered_at_another_location(spark, market, tmp_path):
    market.set_up(spark)
    conflicting_market = Market(str(tmp_path / "elsewhere"), market.namespace)
    with pytest.raises(SettingError, match="exists and is not"):
        conflicting_market.set_up(spark)
    with pytest.raises(SettingError, match="exists and is not"):
        conflicting_market.trades.upsert(make_streamed_trades(spark, (1, 0, 1.0)))


def test_connector_upsert_deduplicates_by_key_and_writes_only_trade_columns(
    spark, tmp_path
):
    ConnectorTradesTable("parquet", {"path": str(tmp_path)}).upsert(
        make_streamed_trades(spark, (1, 0, 10.0), (2, 0, 11.0))
    )
    written_df = spark.read.parquet(str(tmp_path))
    assert tuple(written_df.columns) == TRADE_COLUMNS
    assert collect_column(written_df, "price", "price") == [11.0]
