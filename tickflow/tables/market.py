"""Table definitions for the ``market`` namespace: trades and their 15-second averages."""

from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession

from tickflow.settings import require_settings
from tickflow.tables.catalog import CatalogTable

TRADES = "trades"
AVERAGES = "running_averages_15_sec"

TRADE_KEY = ("symbol", "trade_timestamp")
TRADE_VERSION = ("precedence", "source_partition", "source_offset", "source_pos")
AVERAGE_KEY = ("symbol", "window_start")

# Public columns exposed to readers and external stores. The tables also have internal metadata columns.
TRADE_COLUMNS = (
    "uuid",
    "symbol",
    "trade_conditions",
    "price",
    "volume",
    "trade_timestamp",
    "ingest_timestamp",
)
AVERAGE_COLUMNS = ("uuid", "symbol", "price_volume_multiply", "ingest_timestamp")
WINDOW_COLUMNS = (
    "symbol",
    "window_start",
    "window_end",
    "trade_count",
    "price_volume_multiply",
)


class Precedence(IntEnum):
    """Writer priority for key conflicts in the trades table. See :mod:`tickflow.tables.epochs` for merges."""

    BACKFILLED = -1
    LOADED = 0
    STREAMED = 1


def trades_table(location: str, catalog_name: str | None = None) -> CatalogTable:
    """Define the trades table, with one row per symbol and timestamp.

    Partitioning by date and sorting files by symbol and timestamp speed up range scans, and a Bloom
    filter speeds up ID lookups. Key conflicts are resolved by highest ``precedence``, then by
    highest source position. ``written_by`` identifies the streaming run that wrote the row.
    """
    return CatalogTable(
        location=location,
        catalog_name=catalog_name,
        columns="""
            uuid string, symbol string, trade_conditions string, price double, volume double,
            trade_timestamp timestamp, ingest_timestamp timestamp, precedence bigint,
            source_partition bigint, source_offset bigint, source_pos int, written_by int
        """,
        key=TRADE_KEY,
        time_column="trade_timestamp",
        date_column="trade_date",
        indexed=("uuid",),
        clustered=True,
        version=TRADE_VERSION,
        written_at="ingest_timestamp",
    )


def averages_table(location: str, catalog_name: str | None = None) -> CatalogTable:
    """Define the averages table, which holds the mean of price times volume per symbol and window.

    ``value_sum`` allows a window to be updated incrementally. ``batch_id`` is the last streaming
    micro-batch included in the row, or -1. Batch jobs preserve it and increment ``revision`` instead,
    so the stream continues aggregating on top of their output.
    """
    return CatalogTable(
        location=location,
        catalog_name=catalog_name,
        columns="""
            uuid string, symbol string, price_volume_multiply double, ingest_timestamp timestamp,
            window_start timestamp, window_end timestamp, trade_count bigint, value_sum double,
            batch_id bigint, revision bigint
        """,
        key=AVERAGE_KEY,
        time_column="window_start",
        date_column="window_date",
        clustered=True,
        version=("batch_id", "revision"),
        written_at="ingest_timestamp",
    )


@dataclass(frozen=True)
class Market:
    """The trades and averages tables under one storage location, with an optional catalog ``namespace``."""

    location: str
    namespace: str | None = "market"

    def __post_init__(self) -> None:
        require_settings(storage_location=self.location)

    @property
    def trades(self) -> CatalogTable:
        """The trades table."""
        return trades_table(f"{self.location}/{TRADES}", self._catalog_name(TRADES))

    @property
    def averages(self) -> CatalogTable:
        """The averages table."""
        return averages_table(
            f"{self.location}/{AVERAGES}", self._catalog_name(AVERAGES)
        )

    def set_up(self, spark: SparkSession) -> None:
        """Create the namespace and both tables if they do not exist. Safe to call on every startup."""
        self.trades.create(spark)
        self.averages.create(spark)

    def column_census(self, spark: SparkSession) -> DataFrame:
        """Return the data type and non-null count of each public column, as exposed through SQL."""
        trade_stats_df = self.trades.filled_columns(spark, TRADE_COLUMNS)
        return trade_stats_df.union(
            self.averages.filled_columns(spark, AVERAGE_COLUMNS)
        )

    def _catalog_name(self, table_name: str) -> str | None:
        return None if self.namespace is None else f"{self.namespace}.{table_name}"
