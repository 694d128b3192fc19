"""Commands that create, load, repair and compact the market tables, and apply retention to file-backed topics."""

from pyspark.sql.functions import struct, to_json

from tickflow.cli.options import CommandGroup, Invocation
from tickflow.models.anomalies import save_profiles
from tickflow.sources.dataset import read_table
from tickflow.sources.topics import FolderTopic
from tickflow.streaming.kinds import STREAM_TABLES
from tickflow.tables import compaction, maintenance, retention
from tickflow.tables.connector import build_cassandra_ddl
from tickflow.tables.quarantine import unkeyed_trades_table

commands = CommandGroup()


@commands.add("tables", "namespace")
def set_up(job: Invocation) -> None:
    """Create the namespace and the trades and averages tables if they do not exist."""
    job.market.set_up(job.spark)


@commands.add("tables stored_trades", "namespace")
def load(job: Invocation) -> None:
    """Load an exported trades table."""
    maintenance.load_trades(
        job.market.trades, read_table(job.spark, "stored_trades", job.stored_trades)
    )


@commands.add("tables trade_log quarantine", "namespace")
def merge(job: Invocation) -> None:
    """Upsert raw trades into the trades table, replacing rows with matching keys."""
    trade_log_df = read_table(job.spark, "trade_log", job.trade_log)
    maintenance.merge_trades(
        job.market.trades, trade_log_df, unkeyed_trades_table(job.quarantine)
    )


@commands.add("tables envelopes", "namespace")
def backfill(job: Invocation) -> None:
    """Backfill archived trades that are missing from the trades table."""
    maintenance.backfill_trades(
        job.market.trades, read_table(job.spark, "envelopes", job.envelopes)
    )


@commands.add("tables trade_log", "namespace")
def refresh_averages(job: Invocation) -> None:
    """Compute the averages table from raw trades."""
    maintenance.refresh_averages(
        job.market.averages, read_table(job.spark, "trade_log", job.trade_log)
    )


@commands.add("tables trade_log", "namespace")
def repair_averages(job: Invocation) -> None:
    """Update the averages of closed windows to include late-arriving trades."""
    corrected_df = maintenance.repair_averages(
        job.market.averages, read_table(job.spark, "trade_log", job.trade_log)
    )
    print(f"corrected {corrected_df.count()} windows")


@commands.add("tables", "namespace")
def compact(job: Invocation) -> None:
    """Compact the modified date partitions of the trades and averages tables and print the superseded directories."""
    for table in (job.market.trades, job.market.averages):
        for superseded_dir in compaction.compact(job.spark, table):
            print(superseded_dir)


@commands.add("kind location")
def compact_table(job: Invocation) -> None:
    """Compact a stopped stream's table or ledger and print the superseded directories."""
    for superseded_dir in compaction.compact(
        job.spark, STREAM_TABLES[job.kind](job.location)
    ):
        print(superseded_dir)


@commands.add("topic_folder", "present retention_hours retention_bytes")
def expire(job: Invocation) -> None:
    """Apply retention to a file-backed topic, then print a per-partition report and list the expired files."""
    topic = FolderTopic(job.topic_folder)
    policy = retention.Retention(job.retention_hours, job.retention_bytes)
    report_df = retention.expire_records(job.spark, topic, policy, job.present).orderBy(
        "partition_id"
    )
    for lines_df in (
        report_df.select(to_json(struct("*"))),
        retention.find_expired_files(job.spark, topic),
    ):
        for (line,) in lines_df.toLocalIterator():
            print(line)


@commands.add("cassandra_keyspace")
def store_definitions(job: Invocation) -> None:
    """Print the DDL for a Cassandra keyspace and its trades and averages tables."""
    print(*build_cassandra_ddl(job.cassandra_keyspace), sep="\n")


@commands.add("tables profiles", "namespace")
def learn_profiles(job: Invocation) -> None:
    """Fit and save per-symbol anomaly detection profiles from the trades table."""
    save_profiles(job.market.trades.read(job.spark), job.profiles)
