"""Keyed tables registered in the session catalog for SQL users and dashboards."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tickflow import filesystem
from tickflow.settings import SettingError
from tickflow.tables.keyed import KeyedTable


@dataclass(frozen=True, kw_only=True)
class CatalogTable(KeyedTable):
    """A keyed table that can also be queried in SQL when given a ``catalog_name`` such as ``market.trades``.

    That name refers to a deduplicated view with one row per key. The underlying external table
    ``<name>_versions`` exposes every write since the last compaction.
    """

    catalog_name: str | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.catalog_name and not re.fullmatch(
            r"\w+\.\w+", self.catalog_name, re.ASCII
        ):
            raise SettingError(
                f"{self.catalog_name!r} is not of the form namespace.table"
            )

    def create(self, spark: SparkSession) -> None:
        """Create the directory, namespace, table and view if they do not exist."""
        super().create(spark)
        if not self.catalog_name:
            return
        self._is_registered(spark)
        for statement in self._definitions(
            filesystem.qualify_path(spark, self.location)
        ):
            spark.sql(statement)
        self._update_partitions(spark)

    def append(self, df: DataFrame, layer: Column | None = None) -> None:
        """Append rows as new files and, if the table is registered, sync its partitions to the catalog."""
        is_registered = self.catalog_name and self._is_registered(df.sparkSession)
        super().append(df, layer)
        if is_registered:
            self._update_partitions(df.sparkSession)

    def filled_columns(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Return one row per column with its data type and non-null count, queried through the catalog."""
        df = spark.table(self.catalog_name)
        column_types = dict(df.dtypes)
        column_stats = (
            struct(
                lit(self.catalog_name.partition(".")[2]).alias("table_name"),
                lit(column).alias("column_name"),
                lit(column_types[column]).alias("data_type"),
                count(column).alias("filled_rows"),
            )
            for column in columns
        )
        return df.agg(array(*column_stats).alias("census")).select(inline("census"))

    def _definitions(self, location: str) -> list[str]:
        name = self.catalog_name
        namespace = self.catalog_name.partition(".")[0]
        parent_dir = location.rpartition("/")[0]
        partition_by = ", ".join((*self.selective_key(), self.date_column))
        order_by = ", ".join(
            [
                *(f"{column} DESC" for column in self.version),
                *filter(None, [self.written_at]),
            ]
        )
        return [
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(parent_dir)}",
            f"""
            CREATE TABLE IF NOT EXISTS {name}_versions ({self.columns}) USING parquet
            PARTITIONED BY ({self.date_column} date, generation int, layer string)
            LOCATION {_quote_sql_string(location)}
            """,
            f"""
            CREATE VIEW IF NOT EXISTS {name} AS
            SELECT * EXCEPT (generation, layer, version_rank)
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS version_rank FROM {name}_versions
            )
            WHERE version_rank = 1 AND NOT {self.deleted or "false"}
            """,
        ]

    def _is_registered(self, spark: SparkSession) -> bool:
        """Return whether this table is in the catalog. Raise ``SettingError`` if another table uses its name."""
        versions_table = f"{self.catalog_name}_versions"
        expected_location = filesystem.qualify_path(spark, self.location)
        if spark.catalog.tableExists(versions_table):
            metadata = json.loads(
                spark.sql(f"DESCRIBE EXTENDED {versions_table} AS JSON").first()[0]
            )
            if (
                metadata["type"] == "EXTERNAL"
                and filesystem.qualify_path(spark, metadata["location"])
                == expected_location
            ):
                return True
        elif not spark.catalog.tableExists(self.catalog_name):
            return False
        raise SettingError(
            f"{self.catalog_name} exists and is not the table in {expected_location}"
        )

    def _update_partitions(self, spark: SparkSession) -> None:
        """Sync the catalog's partition metadata with storage. The table is external, so no files are modified."""
        versions_table = f"{self.catalog_name}_versions"
        catalog_partitions = {
            row.partition
            for row in spark.sql(f"SHOW PARTITIONS {versions_table}").collect()
        }
        current_partitions = {
            f"{self.date_column}={partition.day}/generation={partition.generation}/layer={layer}"
            for partition in self.partitions(spark)
            for layer in partition.layers
        }
        if specs_to_add := " ".join(
            map(_partition_spec, sorted(current_partitions - catalog_partitions))
        ):
            spark.sql(f"ALTER TABLE {versions_table} ADD IF NOT EXISTS {specs_to_add}")
        if specs_to_drop := ", ".join(
            map(_partition_spec, sorted(catalog_partitions - current_partitions))
        ):
            spark.sql(f"ALTER TABLE {versions_table} DROP IF EXISTS {specs_to_drop}")
        spark.catalog.refreshTable(versions_table)


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_sql_string(value)}' for column, value in pairs)})"


def _quote_sql_string(value: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", value) + "'"
