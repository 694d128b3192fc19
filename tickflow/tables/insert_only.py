"""Insert-only tables that store each key once, regardless of how often or how late it is redelivered."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickflow.tables.folder import FolderTable


@dataclass(frozen=True, kw_only=True)
class InsertOnlyTable(FolderTable):
    """A table of immutable rows.

    Inserts are deduplicated against the table itself, so a streaming writer needs no state or
    watermark, and a partially written batch can be completed by retrying it.
    """

    def insert_new(self, df: DataFrame, times: DataFrame | None = None) -> None:
        """Insert rows whose key is not already in the table. Expects at most one row per key.

        Partition pruning requires an extra pass over the time column. If ``df`` is expensive to
        compute, pass the upstream DataFrame that supplies its time column as ``times``.
        """
        existing_df = self.scan_near(df if times is None else times)
        self.append(self.join_by_key(df, existing_df, "left_anti"))
