"""Spark session creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default Parquet timestamp encoding has no statistics, which prevents data skipping on time filters.
PARQUET_TIMESTAMP_CONFIG = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def get_spark_session(app_name: str) -> SparkSession:
    """Return the active session, or create one with the session time zone set to UTC.

    Cluster settings, such as ``spark.checkpoint.dir``, come from ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
