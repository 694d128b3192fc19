"""File source for frames captured from the feed's socket."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
)

from tickflow.settings import require_settings, require_choice
from tickflow.sources.dataset import SCHEMAS, create_file_stream_reader

FRAME_FORMATS = ("parquet", "json", "text")
_LINES_PER_FILE = 2**32
_FILE_SPLIT_COLUMNS = ["file_path", "file_name", "file_block_start"]


@dataclass(frozen=True)
class FrameSource:
    """A file or directory of captured frames.

    ``parquet`` and ``json`` files use the ``feed_frames`` table schema. ``text`` files contain
    one raw frame per line and are numbered in capture order, like rotated log files
    (``frames-000042.txt``). For text files, ``frame_id`` is derived from the file number and
    line number, and ``received_at`` is the file's modification time.
    """

    location: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        require_settings(frames_location=self.location)
        require_choice("frame format", self.format, FRAME_FORMATS)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the capture files. Use :meth:`frames` to convert each micro-batch to frames."""
        if self.format == "text":
            lines = create_file_stream_reader(spark).text(self.location, lineSep="\n")
            return lines.select(
                "value",
                *(
                    f"_metadata.{name}"
                    for name in (*_FILE_SPLIT_COLUMNS, "file_modification_time")
                ),
            )
        reader = (
            create_file_stream_reader(spark)
            .format(self.format)
            .option("mode", "FAILFAST")
        )
        return (
            reader.schema(SCHEMAS["feed_frames"])
            .load(self.location)
            .drop("connection_id")
        )

    def frames(self, batch: DataFrame) -> DataFrame:
        """Return the ``frame_id``, ``received_at`` and ``frame_text`` of each frame in a micro-batch."""
        return _add_line_numbers(batch) if self.format == "text" else batch


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert text lines to frames, deriving ``frame_id`` from the file number and line number.

    Lines are numbered within each file split and offset by the line count of the preceding splits,
    so line numbers do not depend on how the file is split.
    """
    file_name = col("file_name")
    file_number = coalesce(
        regexp_extract(file_name, r"\A\D*(\d{1,9})\D*\z", 1).try_cast("bigint"),
        raise_error(
            concat(lit("a capture file needs one number in its name: "), file_name)
        ),
    )
    # A file scan reads lines in order, so the generated IDs are the same on every evaluation.
    indexed_lines = lines.withColumn("serial", monotonically_increasing_id())
    split_stats = indexed_lines.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        count("*").alias("lines"), F.min("serial").alias("first_serial")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - col("lines")
    split_offsets = split_stats.select(
        *_FILE_SPLIT_COLUMNS,
        (file_number * _LINES_PER_FILE + lines_before - col("first_serial")).alias(
            "shift"
        ),
    )
    # The offsets are safe to broadcast: there is one row per split, and micro-batch size is bounded.
    return indexed_lines.join(broadcast(split_offsets), _FILE_SPLIT_COLUMNS).select(
        (col("serial") + col("shift")).alias("frame_id"),
        col("file_modification_time").alias("received_at"),
        regexp_replace("value", r"\r\z", "").alias("frame_text"),
    )
