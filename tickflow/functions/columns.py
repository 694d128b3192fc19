"""Small helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be negated safely."""
    return condition.eqNullSafe(True)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however often it is referenced downstream.

    The optimizer inlines a regular expression into each filter on its result, but does not inline
    a generator. Use this as a top-level expression in ``select`` or ``withColumn``.
    """
    return explode(array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``, which may reference it for every element of an array."""
    return transform(array(expr), lambda value: func(value))[0]
