"""Aggregate trades over many overlapping time ranges using a segment tree.

A direct range join costs O(ranges * trades). Instead, the range boundaries split each symbol's
timeline into numbered segments, and each trade is assigned to one segment. Segments are
aggregated into aligned blocks whose sizes are powers of two, so any range is covered by at most
two blocks of each size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    explode,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    sequence,
    struct,
    transform,
    unix_micros,
    when,
)

from tickflow.operators.joins import join_hot_keys
from tickflow.operators.ordered import Slices
from tickflow.operators.trades import has_turnover
from tickflow.workspace import materialize

_OPEN_START = -(2**63) + 1
_OPEN_END = 2**63 - 1


def range_summaries(lookups: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the trade count, volume and price range for each lookup's ``symbol`` and time range.

    ``from_time`` is inclusive and ``to_time`` is exclusive; a null leaves that side unbounded.
    """
    ranges = lookups.select(
        "lookup_id",
        "symbol",
        coalesce(unix_micros("from_time"), lit(_OPEN_START)).alias("start"),
        coalesce(unix_micros("to_time"), lit(_OPEN_END)).alias("end"),
    ).filter(isnotnull("symbol") & (col("start") < col("end")))
    bounds = ranges.select(
        "lookup_id", "symbol", explode(array("start", "end")).alias("at")
    )
    segments = materialize(_aggregate_segments(bounds, stored))
    spans = (
        bounds.join(segments, ["at", "symbol"])
        .groupBy("lookup_id", "symbol")
        .agg(F.min("segment").alias("first"), F.max("segment").alias("end"))
    )
    lookup_blocks = spans.select(
        "lookup_id", "symbol", inline(_covering_blocks(col("first"), col("end")))
    )
    grouped = join_hot_keys(
        lookup_blocks, _aggregate_blocks(segments), ["block", "level", "symbol"]
    ).groupBy("lookup_id")
    summaries = lookups.select("lookup_id").join(
        grouped.agg(*_summary_aggregates()), "lookup_id", "left"
    )
    return summaries.fillna({"trade_count": 0, "total_volume": 0.0})


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_volume").alias("total_volume"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    ]


def _aggregate_segments(bounds: DataFrame, stored: DataFrame) -> DataFrame:
    """Aggregate trades between consecutive boundaries. Each symbol's segments are numbered from 1."""
    trades = stored.filter(has_turnover()).select(
        "symbol",
        unix_micros("trade_timestamp").alias("at"),
        lit(1).alias("trade_count"),
        col("volume").alias("total_volume"),
        col("price").alias("low_price"),
        col("price").alias("high_price"),
    )
    boundary_rows = bounds.select("symbol", "at", lit(0).alias("trade_count"))
    timeline = trades.unionByName(boundary_rows.distinct(), allowMissingColumns=True)
    slices = Slices.of(
        trades.select(*boundary_rows.columns).union(boundary_rows), "at", "trade_count"
    )
    segmented = slices.running(
        timeline, ["symbol"], segment=(F.sum, 1 - col("trade_count"))
    )
    grouped = segmented.filter("segment > 0").groupBy("symbol", "segment")
    return grouped.agg(F.min("at").alias("at"), *_summary_aggregates())


def _aggregate_blocks(segments: DataFrame) -> DataFrame:
    """Aggregate segments into blocks; block ``b`` of a level starts at segment ``b * 2**level``."""
    exploded = segments.withColumn("level", explode(_levels(col("segment"))))
    block = _shift_right(col("segment"), col("level")).alias("block")
    return (
        exploded.filter("trade_count > 0")
        .groupBy("symbol", "level", block)
        .agg(*_summary_aggregates())
    )


def _covering_blocks(start: Column, end: Column) -> Column:
    """Return the blocks that cover the half-open segment range ``[start, end)``."""

    def get_boundary_blocks(level: Column) -> Column:
        low = _shift_right(start - 1, level) + 1
        high = _shift_right(end, level)
        return array(
            when((low < high) & (low % 2 == 1), _block_struct(level, low)),
            when((low < high) & (high % 2 == 1), _block_struct(level, high - 1)),
        )

    return array_compact(flatten(transform(_levels(end - start), get_boundary_blocks)))


def _block_struct(level: Column, block_index: Column) -> Column:
    return struct(level.alias("level"), block_index.alias("block"))


def _levels(segment_count: Column) -> Column:
    """Return the levels whose blocks hold at most ``segment_count`` segments."""
    return sequence(lit(0), length(F.bin(segment_count)) - 1)


def _shift_right(value: Column, num_bits: Column) -> Column:
    return call_function("shiftright", value, num_bits)
