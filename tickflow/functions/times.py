"""Epoch arithmetic. Everything is in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_seconds,
    when,
)

from tickflow.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MAX_EPOCH_MS = 253_402_300_799_999


def is_valid_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """True for epoch milliseconds in the years 1970 to 9999."""
    return as_column(epoch_ms).between(0, MAX_EPOCH_MS)


def from_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp losslessly; null outside the years 1970 to 9999."""
    return when(is_valid_epoch_ms(epoch_ms), timestamp_millis(epoch_ms))


def floor_time(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Return the start of the epoch-aligned window of ``seconds`` that contains ``timestamp``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(seconds).cast("bigint") * MICROS_PER_SECOND)
    )


def window_index(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the window of ``seconds`` that contains ``timestamp``; window 0 starts at the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def add_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)
