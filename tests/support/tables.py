"""Helpers for writing small test tables and comparing results, with rows as dictionaries."""

import io
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START = datetime(2025, 3, 4, tzinfo=UTC)
START_MS = (START - EPOCH) // timedelta(milliseconds=1)

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_WIRE_TRADE = pa.struct(
    {"c": pa.list_(_TEXT), "p": _NUMBER, "s": _TEXT, "t": _ID, "v": _NUMBER}
)
_POSITION_FIELDS = {"partition_id": _ID, "msg_offset": _ID}
_TRADE_VALUE_FIELDS = {"symbol": _TEXT, "price": _NUMBER, "volume": _NUMBER}
TABLE_SCHEMAS = {
    "feed_frames": dict(
        frame_id=_ID, connection_id=_ID, received_at=_TIME, frame_text=_TEXT
    ),
    "topic_records": dict(
        _POSITION_FIELDS,
        topic=_TEXT,
        msg_key=pa.binary(),
        payload=pa.binary(),
        produced_at=_TIME,
    ),
    "envelopes": dict(
        envelope_id=_ID, received_at=_TIME, msg_type=_TEXT, trades=pa.list_(_WIRE_TRADE)
    ),
    "trade_log": dict(
        seq=_ID,
        **_TRADE_VALUE_FIELDS,
        trade_ms=_ID,
        conditions=pa.list_(_TEXT),
        received_at=_TIME,
    ),
    "stored_trades": dict(
        _TRADE_VALUE_FIELDS,
        uuid=_TEXT,
        trade_conditions=_TEXT,
        trade_timestamp=_TIME,
        ingest_timestamp=_TIME,
    ),
    "trade_lookups": dict(
        lookup_id=_ID,
        kind=_TEXT,
        uuid=_TEXT,
        symbol=_TEXT,
        from_time=_TIME,
        to_time=_TIME,
    ),
    "consumer_log": dict(
        _POSITION_FIELDS,
        log_id=_ID,
        group_name=_TEXT,
        processed_at=_TIME,
        duration_s=_NUMBER,
        did_commit=pa.bool_(),
    ),
    "api_requests": dict(
        request_id=_ID, client_id=_ID, endpoint=_TEXT, requested_at=_TIME
    ),
    "subscriptions": dict(symbol=_TEXT, origin=_TEXT, subscribed_at=_TIME),
    "instruments": dict(symbol=_TEXT, venue=_TEXT, base_asset=_TEXT, quote_asset=_TEXT),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def from_epoch_ms(epoch_ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=epoch_ms)


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[table]))


def make_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame with the schema of ``table``; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_file(data_dir: Path, table: str, rows: Sequence[dict]) -> str:
    """Append one Parquet file to a table in ``data_dir`` and return the table's location."""
    location = data_dir / f"{table}.parquet"
    location.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    # Write with a leading underscore, then rename, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), location / f"_{file_name}")
    (location / f"_{file_name}").rename(location / file_name)
    return str(location)


def write_dataset(
    data_dir: Path, rows_by_table: Mapping[str, Sequence[dict]], files: int = 1
) -> str:
    for table in TABLE_SCHEMAS:
        for file_index in range(files):
            append_file(
                data_dir, table, rows_by_table.get(table, [])[file_index::files]
            )
    return str(data_dir)


def read_rows(data_dir: str, table: str, *distinct_by: str) -> list[dict]:
    """Read a table, deduplicating and sorting by the ``distinct_by`` columns if given."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    if not distinct_by:
        return rows
    by_key = {tuple(row[name] for name in distinct_by): row for row in rows}
    return [by_key[key] for key in sorted(by_key)]


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the tables of a dataset."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in TABLE_SCHEMAS:
            location = Path(data_dir, f"{table}.parquet")
            if location.exists():
                files = location / "*.parquet" if location.is_dir() else location
                connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(statement)).to_pylist()


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_column(df: DataFrame, column: str, order_by: str) -> list:
    """Return the values of ``column``, sorted by the ``order_by`` column."""
    return [
        row[column] for row in sorted(collect_rows(df), key=lambda row: row[order_by])
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows match, ignoring order. Doubles are compared with a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row: dict) -> list[str]:
    values = (row[name] for name in sorted(row))
    return [
        str(v.astimezone(UTC) if isinstance(v, datetime) else v)
        for v in values
        if not isinstance(v, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            got != got and wanted != wanted
        )
    if isinstance(got, dict):
        return got.keys() == wanted.keys() and all(
            _values_match(got[name], wanted[name]) for name in got
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
