"""Predicates and defaults for doubles that may be null, NaN or infinite.

Spark sorts NaN above infinity, so plain comparisons exclude it and can be pushed down to the Parquet scan.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import when

from tickflow.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """True for a number that is neither NaN nor infinite; null for null."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """True for a finite positive number; null for null."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinities with zero."""
    return when(is_finite(value), as_column(value)).otherwise(0.0)


def positive_or_zero(value: ColumnOrName) -> Column:
    """Keep finite positive numbers and replace everything else with zero."""
    return when(is_positive(value), as_column(value)).otherwise(0.0)
