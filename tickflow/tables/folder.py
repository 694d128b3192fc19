"""The partition layout shared by all Parquet tables.

::

    <location>/<date column>=<UTC date>/generation=<n>/layer=<name>/part-*.parquet

Writes are append-only, so a failed write cannot corrupt existing data. The first write to a date
creates its ``base`` layer, and later writes go to change layers. Compaction writes a new generation
for a date, and readers use the latest one. Concurrent writers are not supported.
"""

import math
import operator
import secrets
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    equal_null,
    lit,
    pmod,
    str_to_map,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tickflow import filesystem
from tickflow.functions.columns import any_of
from tickflow.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    window_index,
    utc_date,
)
from tickflow.session import PARQUET_TIMESTAMP_CONFIG, temporary_settings
from tickflow.settings import require_settings

BASE = "base"
EPOCH = date(1970, 1, 1)
_CHANGES = "changes"
_HOURLY_CHANGES = "changes-%02dh"
_HOUR_MICROS = HOUR * MICROS_PER_SECOND
_MAX_TIME_RANGES = 32
_OPEN_FILES_PER_TASK = 8


@dataclass(frozen=True)
class Partition:
    """The current generation and layers of a date partition."""

    day: date
    generation: int
    layers: tuple[str, ...]

    @property
    def is_single_write(self) -> bool:
        """True if nothing has been appended since the first write or the last compaction."""
        return self.layers == (BASE,)

    def limited_to(self, epoch_hours: set[int]) -> "Partition":
        """Return a copy pruned to the layers that may contain rows for the given hours."""
        start_hour = (self.day - EPOCH).days * 24
        excluded = {
            _HOURLY_CHANGES % hour
            for hour in range(24)
            if start_hour + hour not in epoch_hours
        }
        layers = (
            ()
            if len(excluded) == 24
            else tuple(layer for layer in self.layers if layer not in excluded)
        )
        return replace(self, layers=layers)


@dataclass(frozen=True, kw_only=True)
class FolderTable:
    """A Parquet table with an explicit schema, partitioned by the UTC date of a timestamp column.

    Attributes:
        location: The table's root directory.
        columns: The schema, as a DDL string.
        key: The columns that identify a row.
        time_column: The timestamp column used for partitioning. It must be equal across all rows with
            the same key. If unset, all rows go to the 1970-01-01 partition.
        date_column: The name of the date partition column.
        indexed: Columns that get a Bloom filter for point lookups.
        clustered: Whether every write sorts its files, for tables that are read by key. Other
            tables are mostly read by time range and partition their changes by hour instead.
        null_keys: Whether keys are compared with null-safe equality.
    """

    location: str
    columns: str
    key: tuple[str, ...]
    time_column: str | None = None
    date_column: str = "date"
    indexed: tuple[str, ...] = ()
    clustered: bool = False
    null_keys: bool = False

    def __post_init__(self) -> None:
        require_settings(table_location=self.location)

    @property
    def schema(self) -> StructType:
        """The table schema, parsed from ``columns``."""
        return StructType.fromDDL(self.columns)

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist."""
        filesystem.make_folder(spark, self.location)

    def partitions(self, spark: SparkSession) -> list[Partition]:
        """List the latest generation of each date partition, oldest date first."""
        pattern = f"{self.date_column}=*/generation=*/layer=*"
        layers = defaultdict(list)
        for path in filesystem.find(spark, self.location, pattern):
            day, generation, layer = (
                segment.partition("=")[2] for segment in path.split("/")
            )
            layers[date.fromisoformat(day), int(generation)].append(layer)
        latest_generations = dict(sorted(layers))
        return [
            Partition(*key, tuple(sorted(layers[key])))
            for key in latest_generations.items()
        ]

    def folder(self, day: date, generation: int) -> str:
        """Return the directory path for a date and generation."""
        return f"{self.location}/{self.date_column}={day}/generation={generation}"

    def scan(self, spark: SparkSession, partitions: Iterable[Partition]) -> DataFrame:
        """Read all stored rows in the given partitions without resolving versions."""
        paths = [
            f"{self.folder(p.day, p.generation)}/layer={layer}"
            for p in partitions
            for layer in p.layers
        ]
        if not paths:
            return (
                spark.range(0)
                .select(lit(None).cast(self.schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return spark.read.schema(self.columns).parquet(*paths, recursiveFileLookup=True)

    def versions(self, spark: SparkSession) -> DataFrame:
        """Read all row versions in the current files, including superseded ones."""
        return self.scan(spark, self.partitions(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's rows."""
        return self.read_partitions(spark, self.partitions(spark))

    def read_between(
        self, spark: SparkSession, start: datetime, end: datetime
    ) -> DataFrame:
        """Read rows in the time range ``[start, end)`` without listing files in other date partitions."""
        start_date = start.astimezone(UTC).date()
        end_date = end.astimezone(UTC).date()
        df = self.read_partitions(
            spark,
            [p for p in self.partitions(spark) if start_date <= p.day <= end_date],
        )
        return df.filter(
            (col(self.time_column) >= start) & (col(self.time_column) < end)
        )

    def read_partitions(
        self, spark: SparkSession, partitions: list[Partition]
    ) -> DataFrame:
        """Read the table's rows in the given partitions."""
        return self.scan(spark, partitions)

    def resolve(self, versions_df: DataFrame, *derived_columns: str) -> DataFrame:
        """Resolve row versions to the rows visible to readers. The base implementation returns them all.

        ``derived_columns`` are columns derived from the key by which ``versions_df`` is partitioned.
        """
        return versions_df

    def scan_near(self, df: DataFrame, margin_seconds: int = 0) -> DataFrame:
        """Scan the time ranges covered by the time column of ``df``, padded by ``margin_seconds``.

        This keeps the cost of a micro-batch independent of table size: other dates and hours are
        pruned before listing files, and row groups outside the batch's time ranges are skipped.
        """
        spark = df.sparkSession
        partitions = self.partitions(spark)
        if not partitions or self.time_column is None:
            return self.scan(spark, partitions)
        ranges = _collect_time_ranges(df, self.time_column, partitions, margin_seconds)
        if not ranges:
            return self.scan(spark, [])
        hours = {
            hour
            for start, end in ranges
            for hour in range(start // _HOUR_MICROS, end // _HOUR_MICROS + 1)
        }
        time_filter = any_of(
            col(self.time_column).between(
                *(timestamp_micros(lit(micros)) for micros in bounds)
            )
            for bounds in _merge_closest_ranges(ranges, _MAX_TIME_RANGES)
        )
        return self.scan(spark, (p.limited_to(hours) for p in partitions)).filter(
            time_filter
        )

    def append(self, df: DataFrame, layer: Column | None = None) -> None:
        """Append rows as new files. ``layer`` defaults to the base for new dates and a change layer otherwise."""
        partition_date = self.day_of_row()
        generation = lit(None).cast("int")
        if partitions := self.partitions(df.sparkSession):
            current_generations = ",".join(
                f"{p.day}:{p.generation}" for p in partitions
            )
            generation = str_to_map(lit(current_generations))[
                partition_date.cast("string")
            ].cast("int")
        if layer is None:
            layer = when(generation.isNull(), BASE).otherwise(self._changes_layer())
        partition_columns = {
            self.date_column: partition_date,
            "generation": coalesce(generation, lit(0)),
            "layer": layer,
        }
        self.write_files(df, self.location, partition_columns, sort=self.clustered)

    def day_of_row(self) -> Column:
        """Return the expression for a row's partition date."""
        return utc_date(self.time_column) if self.time_column else lit(EPOCH)

    def selective_key(self) -> list[str]:
        """Return the key columns in reverse order, so sorts compare the most selective column first."""
        return list(reversed(self.key))

    def file_order(self) -> list[Column]:
        """Return the sort order within a file: by key, with the time column descending."""
        return [
            desc(name) if name == self.time_column else asc(name) for name in self.key
        ]

    def write_files(
        self,
        df: DataFrame,
        location: str,
        partition_columns: dict[str, Column],
        sort: bool,
    ) -> None:
        """Cast rows to the table schema and write them to ``location``, partitioned by ``partition_columns``."""
        df = df.select(
            *(col(f.name).cast(f.dataType) for f in self.schema)
        ).withColumns(partition_columns)
        if sort:
            df = df.sortWithinPartitions(*partition_columns, *self.file_order())
        # Concurrent output writers let Spark skip sorting unordered rows by partition columns.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": (
                "0" if sort else str(_OPEN_FILES_PER_TASK)
            )
        }
        with temporary_settings(
            df.sparkSession, PARQUET_TIMESTAMP_CONFIG | writer_conf
        ):
            df.write.mode("append").partitionBy(*partition_columns).options(
                **self._write_options()
            ).parquet(location)

    def join_by_key(
        self, left_df: DataFrame, right_df: DataFrame, how: str
    ) -> DataFrame:
        """Semi-join or anti-join two DataFrames on the table's key."""
        keys_df = right_df.select(
            *(col(name).alias(f"other_{name}") for name in self.key)
        )
        equal = equal_null if self.null_keys else operator.eq
        return left_df.join(
            keys_df,
            [equal(col(name), col(f"other_{name}")) for name in self.selective_key()],
            how,
        )

    def _changes_layer(self) -> Column:
        if self.clustered or self.time_column is None:
            return lit(_CHANGES)
        layer_names = lit([_HOURLY_CHANGES % hour for hour in range(24)])
        return layer_names[pmod(window_index(self.time_column, HOUR), lit(24))]

    def _write_options(self) -> dict[str, object]:
        return {
            # Hadoop commits all pending files for an attempt ID. With the default ID, files left by
            # a killed application would be committed along with the retried write.
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30),
            "parquet.bloom.filter.adaptive.enabled": True,
            **{f"parquet.bloom.filter.enabled#{name}": True for name in self.indexed},
        }


def _collect_time_ranges(
    df: DataFrame, time_column: str, partitions: list[Partition], margin_seconds: int
) -> list[tuple[int, int]]:
    """Return the padded min/max timestamp range for each hour in ``df``, in epoch microseconds.

    Only hours in or near an existing date partition are collected, so the result size is bounded
    by the table's partition count.
    """
    margin_days = math.ceil(margin_seconds / DAY)
    epoch_days = {
        (p.day - EPOCH).days + offset
        for p in partitions
        for offset in range(-margin_days, margin_days + 1)
    }
    micros = unix_micros(time_column)
    hourly_bounds_df = (
        df.filter(window_index(time_column, DAY).isin(epoch_days))
        .groupBy(window_index(time_column, HOUR))
        .agg(F.min(micros), F.max(micros))
    )
    margin_micros = margin_seconds * MICROS_PER_SECOND
    return sorted(
        (start - margin_micros, end + margin_micros)
        for _, start, end in hourly_bounds_df.collect()
    )


def _merge_closest_ranges(
    ranges: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges across the smallest gaps until at most ``max_ranges`` remain."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    start_indices = [0, *sorted(indices_by_gap[: max_ranges - 1])]
    return [
        (ranges[i][0], ranges[j - 1][1])
        for i, j in zip(start_indices, [*start_indices[1:], len(ranges)])
    ]
