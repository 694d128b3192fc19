"""Trade formatting for the consumer log."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    size,
    when,
)
from pyspark.sql.types import StringType

from tickflow.functions.columns import ColumnOrName


def format_conditions(conditions: ColumnOrName) -> Column:
    """Join the non-null condition codes with commas; ``"None"`` for a null or empty list."""
    return when(size(conditions) > 0, array_join(conditions, ", ")).otherwise("None")


def format_shortest_decimal(value: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip representation: ``2.0``, ``1e-05``, ``nan``.

    A cast is not enough: before version 19, Java sometimes prints more digits than necessary.
    """

    @arrow_udf(StringType())
    def format_doubles(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        distinct_values = encoded.dictionary.to_numpy().tolist()
        return pa.array(list(map(repr, distinct_values)), pa.string()).take(
            encoded.indices
        )

    return format_doubles(value)


def format_trade_line() -> Column:
    """Format the columns of a typed trade as ``Trade(symbol='...', price=..., ...)``."""
    return concat(
        lit("Trade(symbol='"),
        coalesce("symbol", lit("None")),
        lit("', price="),
        format_shortest_decimal("price"),
        lit(", volume="),
        format_shortest_decimal("volume"),
        lit(", timestamp="),
        col("trade_ms").cast("string"),
        lit(", conditions="),
        format_conditions("conditions"),
        lit(")"),
    )
