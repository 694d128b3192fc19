"""Tables that support upserts by key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from tickflow.operators.ordered import first_per_key
from tickflow.tables.folder import FolderTable, Partition


@dataclass(frozen=True, kw_only=True)
class KeyedTable(FolderTable):
    """A merge-on-read table: upserts are appended, and readers see the highest version of each key.

    Upsert cost scales with the input size, not the table size. Conflicts are resolved by version
    rather than write order, so duplicate, partial and out-of-order batch writes are safe.

    Attributes:
        version: The columns that order the versions of a key, most significant first.
        written_at: A write timestamp column. The earliest write wins version ties, so replays are idempotent.
        deleted: A boolean tombstone column. A key is hidden from readers if its highest version has it set.
    """

    version: tuple[str, ...]
    written_at: str | None = None
    deleted: str | None = None

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, superseding stored rows with a lower version. Expects at most one row per key."""
        self.append(df)

    def read_partitions(
        self, spark: SparkSession, partitions: list[Partition]
    ) -> DataFrame:
        """Read one row per key. Only partitions with change layers require a shuffle."""
        unchanged_df = self.scan(spark, (p for p in partitions if p.is_single_write))
        changed_partitions = [p for p in partitions if not p.is_single_write]
        active_df = self._present(unchanged_df)
        return (
            active_df.union(self.resolve(self.scan(spark, changed_partitions)))
            if changed_partitions
            else active_df
        )

    def resolve(self, versions_df: DataFrame, *derived_columns: str) -> DataFrame:
        """Keep the highest version of each key, then drop tombstones."""
        order_by = [desc(name) for name in self.version] + (
            [asc(self.written_at)] if self.written_at else []
        )
        return self._present(
            first_per_key(
                versions_df, [*self.selective_key(), *derived_columns], order_by
            )
        )

    def lookup(
        self, keys_df: DataFrame, version_filter: Column | None = None
    ) -> DataFrame:
        """Look up rows by key, considering only versions that match ``version_filter`` if given."""
        versions_df = self.scan_near(keys_df)
        if version_filter is not None:
            versions_df = versions_df.filter(version_filter)
        return self.resolve(
            self.join_by_key(
                versions_df, keys_df.select(*self.key).distinct(), "left_semi"
            )
        )

    def find(self, spark: SparkSession, column: str, value: object) -> DataFrame:
        """Read the rows where an indexed column equals ``value``.

        Bloom filters help locate the keys with a match in any version, and only those keys are resolved.
        """
        has_value = col(column) == value
        return self.lookup(self.versions(spark).filter(has_value)).filter(has_value)

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(self.deleted)) if self.deleted else df
