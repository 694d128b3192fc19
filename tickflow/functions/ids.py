"""Deterministic row IDs that are stable across task retries and batch reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, md5

from tickflow.functions.columns import ColumnOrName, as_column


def deterministic_uuid(namespace: str, *key_cols: ColumnOrName) -> Column:
    """Derive a name-based (version 3) UUID from a row's key columns.

    The key columns must not be null, and at most one of them may be free text.
    """
    name = concat_ws(
        "/", lit(namespace), *(as_column(col).cast("string") for col in key_cols)
    )
    digest = md5(name)
    return concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        concat(lit("3"), digest.substr(14, 3)),
        concat(lit("8"), digest.substr(18, 3)),
        digest.substr(21, 12),
    )
