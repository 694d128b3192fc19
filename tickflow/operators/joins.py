"""Joins on skewed keys."""

from pyspark.sql import DataFrame


def join_hot_keys(
    skewed_df: DataFrame, aggregated_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed join keys to per-key aggregates.

    Spark's skew join optimization splits a hot key across tasks only if both sides come directly
    from a shuffle. Aggregates still partitioned by key would prevent that, so they are rebalanced.
    """
    return skewed_df.join(aggregated_df.hint("rebalance"), keys, how)
