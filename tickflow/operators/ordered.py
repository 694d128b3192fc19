"""Skew-resistant window operations that spread each key across multiple tasks.

A window partitioned by symbol processes the busiest symbol in a single task. Here rows are first
range-partitioned into slices of roughly equal size, using sampled boundaries. Windows run per key
and slice, and only a few rows from each are shuffled to combine results across slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, least, lit, unix_micros, when

from tickflow.functions.columns import ColumnOrName, as_column

SLICE = "slice_number"
SLICE_ROWS_SETTING = "spark.tickflow.sliceRows"
_DEFAULT_SLICE_ROWS = 100_000
# At this limit slices grow in size instead; there is still about one per core on a large cluster.
_MAX_SLICES = 2**13
_SAMPLES_PER_SLICE = 16

# An aggregate function that can merge its own partial results, such as F.sum or F.max, and its input.
AggregateSpec = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


@dataclass(frozen=True, eq=False)
class Slices:
    """A sort order and the range boundaries (``cuts``) that divide it into slices.

    ``crowded`` is true if the sample suggests that a single sort key has enough rows to fill a slice.
    """

    order: tuple[Column, ...]
    cuts: tuple[tuple[int, ...], ...] = ()
    crowded: bool = False

    @classmethod
    def of(cls, df: DataFrame, *order_by: ColumnOrName) -> "Slices":
        """Compute slice boundaries for ``df``, sorted ascending by non-null integer expressions.

        This counts and samples ``df``. The boundaries affect only task balance, never results,
        so a cheaper DataFrame with a similar distribution works too, such as the input to a join.
        """
        order_by = tuple(as_column(expr).cast("bigint") for expr in order_by)
        row_count = df.count()
        num_slices = min(
            math.ceil(row_count / slice_rows(df.sparkSession)), _MAX_SLICES
        )
        if num_slices <= 1:
            return cls(order_by)
        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
        sample = sorted(
            map(tuple, df.select(*order_by).sample(fraction, seed=0).collect())
        )
        step = max(1, math.ceil(len(sample) / num_slices))
        is_skewed = any(
            sort_key == later_key for sort_key, later_key in zip(sample, sample[step:])
        )
        return cls(order_by, tuple(sorted(set(sample[step::step]))), is_skewed)

    def uncrowded(self, df: DataFrame) -> DataFrame:
        """Deduplicate only if the sort key is skewed. Use where duplicates cannot affect the result."""
        return df.distinct() if self.crowded else df

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number: the count of boundaries at or before it, found by binary search."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        levels = len(self.cuts).bit_length()
        padded_bounds = np.full((2**levels, len(self.order)), np.iinfo(np.int64).max)
        padded_bounds[1 : len(self.cuts) + 1] = self.cuts
        sort_columns = {f"slice_order_{i}": expr for i, expr in enumerate(self.order)}
        bounds_columns = {
            f"slice_cuts_{i}": lit(values) for i, values in enumerate(padded_bounds.T)
        }
        df = df.withColumns({**sort_columns, **bounds_columns, SLICE: lit(0)})
        for level in reversed(range(levels)):
            probe = col(SLICE) + 2**level
            is_at_or_after = lit(True)
            for sort_column, bounds_column in zip(
                reversed(sort_columns), reversed(bounds_columns)
            ):
                bound = col(bounds_column)[probe]
                is_at_or_after = (col(sort_column) > bound) | (
                    (col(sort_column) == bound) & is_at_or_after
                )
            df = df.withColumn(SLICE, when(is_at_or_after, probe).otherwise(col(SLICE)))
        return df.drop(*sort_columns, *bounds_columns)

    def running(
        self, df: DataFrame, keys: Sequence[str], **aggregates: AggregateSpec
    ) -> DataFrame:
        """Add running aggregates over each key's rows, up to and including the current row.

        For example, ``rank=(F.sum, F.lit(1))`` numbers the rows and ``peak=(F.max, "price")``
        gives the running maximum price.
        """

        def accumulate(window: WindowSpec, frame_end: int) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg_func(name).over(frame)
                for name, (agg_func, _) in aggregates.items()
            }

        df = df.withColumns(
            {name: as_column(expr) for name, (_, expr) in aggregates.items()}
        )
        if not self.cuts:
            return df.withColumns(accumulate(self._window(*keys), 0))
        df = self.label(df)
        # Seed each slice with an extra row holding the aggregates of all preceding slices. Its
        # sort columns are null, so it sorts first.
        seed_rows = (
            df.groupBy(*keys, SLICE)
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregates.items()
                )
            )
            .withColumns(accumulate(Window.partitionBy(*keys).orderBy(SLICE), -1))
            .withColumn("is_opening", lit(True))
        )
        return (
            df.unionByName(seed_rows, allowMissingColumns=True)
            .withColumns(accumulate(self._window(SLICE, *keys), 0))
            .filter(isnull("is_opening"))
            .drop("is_opening", SLICE)
        )

    def neighbours(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_offset: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns that read at most ``max_offset`` preceding or following rows per key."""
        key_window = self._window(*keys)
        if not self.cuts:
            return df.withColumns(build_columns(key_window))
        slice_window = self._window(SLICE, *keys)
        row_count = count("*").over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        row_number = F.row_number().over(slice_window)
        distance_column = {
            "edge_distance": least(row_number, row_count - row_number + 1)
        }
        df = self.label(df)
        distance = col("edge_distance")
        interior_rows = df.withColumns(
            distance_column | build_columns(slice_window)
        ).filter(distance > max_offset)
        # Recompute rows near a slice boundary using a window over the boundary rows of all slices.
        boundary_context = df.withColumns(distance_column).filter(
            distance <= 2 * max_offset
        )
        boundary_rows = boundary_context.withColumns(build_columns(key_window)).filter(
            distance <= max_offset
        )
        return interior_rows.unionByName(boundary_rows).drop("edge_distance", SLICE)

    def _window(self, *partition_by: str) -> WindowSpec:
        return Window.partitionBy(*partition_by).orderBy(*self.order)


def slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per slice."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    top_n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``top_n`` rows for each key, numbered from 1 in ``rank_column``.

    For limits up to 1000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``top_n`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= top_n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order_by, 1, "rank_in_key").drop("rank_in_key")


def slice_by_trade_time(trades: DataFrame) -> Slices:
    """Compute slices ordered by ascending ``trade_timestamp``."""
    return Slices.of(trades, unix_micros("trade_timestamp"))


def with_recency(df: DataFrame, time_column: str) -> DataFrame:
    """Add a ``recency`` row number per symbol, starting at 1 for the latest row."""
    descending_slices = Slices.of(df, -unix_micros(time_column))
    return descending_slices.running(df, ["symbol"], recency=(F.sum, lit(1)))
