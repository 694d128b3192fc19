"""Streaming reads and writes of web archives on shared storage inside Spark tasks, one record at a time."""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

_BUFFER_BYTES = 1024**2
_BATCH_BYTES, _BATCH_ROWS = 8 * 1024**2, 4096
_HTTP_HEADERS = re.compile(rb"HTTP/.*?\n\r?\n", re.DOTALL)


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List plain or gzipped ``extension`` files under ``folder`` as ``archive``, in size-balanced partitions."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*.{{{extension},{extension}.gz}}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path").toDF("archive")


def map_archives(
    archives_df: DataFrame,
    read_rows: Callable[[str], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``read_rows`` to each archive path and return the resulting rows as a DataFrame."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["archive"].to_pylist())
        return to_record_batches(
            (row for path in paths for row in read_rows(path)), schema
        )

    return archives_df.mapInArrow(read_partition, from_arrow_schema(schema))


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, flushing when the row count or total ``payload`` size reaches its limit."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload") or b"")
        if size >= _BATCH_BYTES or len(batch) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


@contextmanager
def open_archive(location: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing it transparently if it is gzipped."""
    fs, path = _resolve_path(location)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


def write_archive(location: str, records: Iterable[bytes]) -> None:
    """Write each record as its own gzip member, so that readers can seek to it.

    Output goes to a temporary file that is renamed on completion, so a retried or failed task leaves no partial archive.
    """
    fs, path = _resolve_path(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.unfinished-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            stream.write(gzip.compress(record, compresslevel=1, mtime=0))
    fs.move(temp_path, path)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid preallocating memory for an untrusted length."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP response headers, which may be missing, and its payload."""
    headers = _HTTP_HEADERS.match(block)
    return (headers[0], block[headers.end() :]) if headers else (b"", block)


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _resolve_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", location, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )
