"""Validate and deduplicate typed trades, and convert them to rows of the keyed trades table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    desc,
    isnotnull,
    lit,
    max_by,
    struct,
    to_json,
)

from tickflow.functions.ids import deterministic_uuid
from tickflow.functions.log_lines import format_conditions, format_trade_line
from tickflow.functions.numbers import is_finite, is_positive
from tickflow.functions.times import from_epoch_ms, is_valid_epoch_ms, utc_date
from tickflow.operators.ordered import first_per_key


def has_key() -> Column:
    """True if a typed trade has the key required for storage: a symbol and a valid timestamp."""
    return isnotnull("symbol") & isnotnull("trade_ms") & is_valid_epoch_ms("trade_ms")


def has_value() -> Column:
    """True if price and volume are both finite, regardless of sign, so their product is defined."""
    return is_finite("price") & is_finite("volume")


def has_turnover() -> Column:
    """True if price and volume are both finite and positive."""
    return is_positive("price") & is_positive("volume")


def trade_value() -> Column:
    """Return price times volume."""
    return col("price") * col("volume")


def filter_keyed_trades(trades: DataFrame) -> DataFrame:
    """Keep typed trades with a valid key and add ``trade_timestamp``."""
    return trades.filter(has_key()).withColumn(
        "trade_timestamp", from_epoch_ms("trade_ms")
    )


def deduplicate_trade_log(trade_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the trade log, returning ``seq`` and the given columns.

    Rows with the same ``seq`` are exact duplicates. Grouping by all columns therefore drops the
    same rows as grouping by ``seq``, and it runs as a hash aggregate instead of a sort.
    """
    return trade_log.select("seq", *columns).distinct()


def last_write_wins(trade_log: DataFrame) -> DataFrame:
    """Keep the trade with the highest ``seq`` per symbol and millisecond, and count the writes."""
    trades = deduplicate_trade_log(
        filter_keyed_trades(trade_log),
        "symbol",
        "trade_timestamp",
        "price",
        "volume",
        "conditions",
    )
    latest_trade = max_by(struct("seq", "price", "volume", "conditions"), "seq")
    return (
        trades.groupBy("trade_timestamp", "symbol")
        .agg(latest_trade.alias("winner"), count("*").alias("writes"))
        .select("symbol", "trade_timestamp", "winner.*", "writes")
    )


def build_table_rows(
    trades: DataFrame,
    *,
    source: Column,
    precedence: int,
    offset: str,
    partition: str | None = None,
    pos: str | None = None,
    run: int = 0,
) -> DataFrame:
    """Convert typed trades to trades table rows, keeping the last trade per key.

    A trade's position in its ``source`` determines both its rank within the key and its id, so
    a replay selects the same rows and generates the same ids.
    """
    position_columns = {
        "source_partition": partition,
        "source_offset": offset,
        "source_pos": pos,
    }
    with_position = filter_keyed_trades(trades).withColumns(
        {
            name: col(column) if column else lit(0)
            for name, column in position_columns.items()
        }
    )
    latest_trades = first_per_key(
        with_position,
        ["trade_timestamp", "symbol"],
        [desc(name) for name in position_columns],
    )
    return latest_trades.withColumns(
        {
            "uuid": deterministic_uuid("trade", source, *position_columns),
            "trade_conditions": to_json("conditions"),
            "ingest_timestamp": current_timestamp(),
            "precedence": lit(int(precedence)),
            "written_by": lit(run),
        }
    )


def build_table_manifest(stored: DataFrame) -> DataFrame:
    """Summarise the trades table per date and symbol, to verify a copy or rewrite against it."""
    return stored.groupBy(
        utc_date("trade_timestamp").alias("trade_date"), "symbol"
    ).agg(
        count("*").alias("trade_count"),
        F.min("trade_timestamp").alias("oldest_at"),
        F.max("trade_timestamp").alias("newest_at"),
        max_by("uuid", "trade_timestamp").alias("newest_uuid"),
    )


def format_log_lines(trade_log: DataFrame) -> DataFrame:
    """Format each trade with a non-null price, volume and timestamp as a consumer log line."""
    is_complete = isnotnull("price") & isnotnull("volume") & isnotnull("trade_ms")
    return (
        trade_log.filter(is_complete)
        .dropDuplicates(["seq"])
        .select(
            "seq",
            format_conditions("conditions").alias("conditions_text"),
            format_trade_line().alias("log_line"),
        )
    )
