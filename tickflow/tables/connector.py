"""Tables in external stores, written through a Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tickflow import filesystem
from tickflow.operators.ordered import first_per_key
from tickflow.settings import require_settings
from tickflow.tables.market import (
    AVERAGE_COLUMNS,
    AVERAGES,
    TRADE_COLUMNS,
    TRADE_KEY,
    TRADES,
)


@dataclass(frozen=True)
class ConnectorTradesTable:
    """A trades table in an external store that treats appends as upserts.

    Within a batch, the highest source position wins. Across batches, the store is last-write-wins.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        require_settings(table_format=self.format)

    def create(self, spark: SparkSession) -> None:
        """No-op: the table and its primary key are defined in the external store."""

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows using only the columns in the target schema. Expects at most one row per key."""
        df.select(*TRADE_COLUMNS).write.format(self.format).options(
            **self.options
        ).mode("append").save()


def cassandra_trades_table(
    keyspace: str, table: str = "trades"
) -> ConnectorTradesTable:
    """Return a Cassandra trades table definition. Set hosts and credentials with ``spark.cassandra.*``."""
    require_settings(keyspace=keyspace, table=table)
    return ConnectorTradesTable(
        "org.apache.spark.sql.cassandra", {"keyspace": keyspace, "table": table}
    )


# Columns, primary key and secondary index column for each table in an external store.
_EXTERNAL_TABLES = {
    TRADES: (TRADE_COLUMNS, TRADE_KEY, "uuid"),
    AVERAGES: (AVERAGE_COLUMNS, ("uuid", "ingest_timestamp"), "symbol"),
}


@dataclass(frozen=True)
class ExternalStore:
    """The trades and averages tables in a last-write-wins external store.

    If the ``path`` option is set, each table is a directory and each delivery appends files to it.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    namespace: str = "market"

    def write(self, table: str, df: DataFrame, delivery_id: int) -> None:
        """Write rows using only the columns in the target schema. Expects at most one row per key."""
        target_options = {"keyspace": self.namespace, "table": table}
        if "path" in self.options:
            target_options = {
                "path": f"{self.options['path']}/{table}/delivery={delivery_id}"
            }
        output_df = df.select(*_EXTERNAL_TABLES[table][0])
        output_df.write.format(self.format).options(
            **{**self.options, **target_options}
        ).mode("append").save()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the latest row for each key in a table."""
        columns, key, _ = _EXTERNAL_TABLES[table]
        reader = spark.read.format(self.format).options(**self.options)
        if "path" not in self.options:
            return reader.load(keyspace=self.namespace, table=table)
        table_path = f"{self.options['path']}/{table}"
        filesystem.make_folder(spark, table_path)
        schema = ", ".join(
            [
                *(f"{name} {_get_column_type(name)}" for name in columns),
                "delivery bigint",
            ]
        )
        deliveries_df = reader.schema(schema).option("path", table_path).load()
        return first_per_key(deliveries_df, key, [desc("delivery")]).drop("delivery")


def build_cassandra_ddl(
    keyspace: str = "market", replication_factor: int = 1
) -> list[str]:
    """Return the CQL statements that create the keyspace and both tables if they do not exist."""
    replication = (
        f"{{'class': 'SimpleStrategy', 'replication_factor': {replication_factor}}}"
    )
    statements = [
        f"CREATE KEYSPACE IF NOT EXISTS {keyspace} WITH replication = {replication};"
    ]
    for table, (columns, key, index_column) in _EXTERNAL_TABLES.items():
        column_defs = (
            f"{name} {'uuid' if name == 'uuid' else _get_column_type(name, 'text')}"
            for name in columns
        )
        statements += [
            f"CREATE TABLE IF NOT EXISTS {keyspace}.{table} ({', '.join(column_defs)}, PRIMARY KEY ({', '.join(key)})) "
            f"WITH CLUSTERING ORDER BY ({key[-1]} DESC);",
            f"CREATE INDEX IF NOT EXISTS ON {keyspace}.{table} ({index_column});",
        ]
    return statements


def _get_column_type(column: str, string_type: str = "string") -> str:
    if column.endswith("timestamp"):
        return "timestamp"
    return "double" if column.startswith(("price", "volume")) else string_type
