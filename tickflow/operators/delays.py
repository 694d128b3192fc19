"""Exact delay percentiles, computed without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_millis, when

from tickflow.operators.joins import join_hot_keys
from tickflow.operators.ordered import Slices
from tickflow.workspace import materialize

_PERCENTILES = (50, 95, 99)


def compute_delay_percentiles(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, count_col: str
) -> DataFrame:
    """Compute nearest-rank percentiles per key of the delay from ``start_col`` to ``end_col``, in whole milliseconds.

    Percentiles are derived from the cumulative counts of a histogram with one bin per millisecond.
    ``count_col`` names the output column holding each key's row count.
    """
    delay = (unix_millis(end_col) - unix_millis(start_col)).alias("delay")
    histogram = materialize(df.groupBy(*keys, delay).count())
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias(count_col))
    ranked = Slices.of(histogram, "delay").running(
        histogram, keys, rank=(F.sum, "count")
    )

    def percentile(percent: int) -> Column:
        meets_rank = col("rank") * 100 >= col(count_col) * percent
        return F.min(when(meets_rank, col("delay"))).alias(f"p{percent}_ms")

    # Group by a struct so Spark does not reuse the join's partitioning for the aggregation,
    # which would prevent it from splitting a skewed key.
    grouped = join_hot_keys(ranked, totals, list(keys)).groupBy(
        struct(*keys, count_col).alias("group")
    )
    stats = grouped.agg(
        F.sum(when(col("delay") < 0, col("count")).otherwise(0)).alias(
            "negative_count"
        ),
        *map(percentile, _PERCENTILES),
        F.max("delay").alias("max_ms"),
    )
    return stats.select("group.*", *stats.columns[1:])
