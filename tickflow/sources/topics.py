"""Topic sources and sinks backed by Kafka or a Parquet directory.

Both implementations use the ``topic_records`` schema, so every job can run on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickflow import filesystem
from tickflow.functions.columns import null_as_false
from tickflow.settings import SettingError, require_settings, require_choice
from tickflow.sources.dataset import SCHEMAS, read_table, stream_table
from tickflow.tables.insert_only import InsertOnlyTable

POSITION_COLUMNS = ("partition_id", "msg_offset")
STARTING_OFFSETS = ("earliest", "latest")
_RECORDS_PER_CORE = 500_000


def records_table(location: str) -> InsertOnlyTable:
    """Define the table of raw topic records, partitioned by ``produced_date``."""
    return InsertOnlyTable(
        location=location,
        columns=SCHEMAS["topic_records"],
        key=POSITION_COLUMNS,
        time_column="produced_at",
        date_column="produced_date",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic or topic archive stored as Parquet files.

    Attributes:
        location: Path to a single file, or to a directory that may receive new files.
        name: Topic name written to published records.
        start: Starting offsets for a job with no checkpoint: ``earliest`` or ``latest``.
        latest_as_of: Resolve ``latest`` to the end offsets at this timestamp instead of the current ones.
    """

    location: str
    name: str = "trades"
    start: str = "earliest"
    latest_as_of: datetime | None = None

    def __post_init__(self) -> None:
        require_settings(topic_location=self.location, topic_name=self.name)
        require_choice("start", self.start, STARTING_OFFSETS)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records that have not expired."""
        return self.unexpired(read_table(spark, "topic_records", self.location))

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the records. When starting from ``latest``, persist the starting offsets under ``checkpoint``."""
        records = self.unexpired(stream_table(spark, "topic_records", self.location))
        if self.start == "earliest":
            return records
        is_skipped = null_as_false(col("msg_offset") <= col("last_skipped"))
        end_offsets = self._skipped_offsets(spark, f"{checkpoint}/start_offsets")
        return (
            records.join(end_offsets, "partition_id", "left")
            .filter(~is_skipped)
            .drop("last_skipped")
        )

    def create(self, spark: SparkSession) -> None:
        """Create the directory if it is missing, so readers can start before the first record arrives."""
        filesystem.make_folder(spark, self.location)

    def publish(self, messages: DataFrame) -> None:
        """Idempotently insert each message's ``payload`` and ``produced_at``, using ``sequence`` as the offset."""
        metadata_columns = {
            "partition_id": lit(0).cast("bigint"),
            "msg_offset": col("sequence"),
            "topic": lit(self.name),
            "msg_key": lit(None),
        }
        records_table(self.location).insert_new(messages.withColumns(metadata_columns))

    def start_at(self, offsets: DataFrame) -> None:
        """Expire records below the ``start_offset`` of each ``partition_id``. Start offsets never decrease."""
        if not filesystem.is_directory(offsets.sparkSession, self.location):
            raise SettingError(
                f"records can expire only in a topic folder, which {self.location} is not"
            )
        offsets.select("partition_id", "start_offset").write.mode("append").parquet(
            self._saved_starts
        )

    def start_offsets(self, spark: SparkSession) -> DataFrame:
        """Return the current ``start_offset`` per ``partition_id``, as set by :meth:`start_at`."""
        offsets = spark.read.schema("partition_id bigint, start_offset bigint").parquet(
            self._saved_starts
        )
        return offsets.groupBy("partition_id").agg(
            F.max("start_offset").alias("start_offset")
        )

    def unexpired(self, records: DataFrame) -> DataFrame:
        """Filter out records below their partition's current start offset."""
        spark = records.sparkSession
        if not (
            filesystem.is_directory(spark, self.location)
            and filesystem.exists(spark, self._saved_starts)
        ):
            return records
        joined = records.join(self.start_offsets(spark), "partition_id", "left")
        return joined.filter(
            ~null_as_false(col("msg_offset") < col("start_offset"))
        ).select(*records.columns)

    @property
    def _saved_starts(self) -> str:
        # The underscore prefix makes Spark skip this directory when scanning the records.
        return f"{self.location}/_retention/start_offsets"

    def _skipped_offsets(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        """Return each partition's end offset, captured on the first run and reused after restarts."""
        if not filesystem.exists(spark, f"{offsets_path}/_SUCCESS"):
            records = self.read(spark)
            if self.latest_as_of is not None:
                records = records.filter(col("produced_at") < self.latest_as_of)
            end_offsets = records.groupBy("partition_id").agg(
                F.max("msg_offset").alias("last_skipped")
            )
            end_offsets.write.mode("append").parquet(offsets_path)
        # An interrupted first run may have left extra rows, so take the minimum per partition.
        end_offsets = spark.read.schema(
            "partition_id bigint, last_skipped bigint"
        ).parquet(offsets_path)
        return end_offsets.groupBy("partition_id").agg(
            F.min("last_skipped").alias("last_skipped")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath.

    Attributes:
        servers: Kafka bootstrap servers.
        name: Topic name.
        start: Starting offsets for a job with no checkpoint: ``earliest`` or ``latest``.
        options: Additional connector options, such as ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    start: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        require_settings(kafka_servers=self.servers, topic_name=self.name)
        require_choice("start", self.start, STARTING_OFFSETS)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records still retained by the broker."""
        return from_kafka_columns(
            spark.read.format("kafka").load(**self.source_options(spark))
        )

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the records. The connector itself persists the starting offsets in ``checkpoint``."""
        return from_kafka_columns(
            spark.readStream.format("kafka").load(**self.stream_options(spark))
        )

    def create(self, spark: SparkSession) -> None:
        """Do nothing: topics are created on the broker."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``payload`` without a key. Delivery is at-least-once: a retried batch is resent."""
        values = messages.sortWithinPartitions("sequence").select(
            col("payload").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        values.write.format("kafka").options(**options).mode("append").save()

    def stream_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the streaming reader options. By default, a backlog is processed in bounded micro-batches."""
        max_offsets = str(_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism)
        return {
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": max_offsets,
            **self.source_options(spark),
        }

    def source_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the reader options. ``minPartitions`` spreads even a single Kafka partition across all cores."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the ``topic_records`` schema."""
    return df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        col("timestamp").alias("produced_at"),
    )
