"""ARC to WARC conversion with payload deduplication.

The first pass indexes the records and their digests. Aggregating that index selects the original record
for each payload. The second pass streams each ARC file into one WARC file, writing duplicates as revisit
records. Payloads are never shuffled, and a task holds one record in memory at a time.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    min_by,
    regexp_replace,
    struct,
)

from tickflow import filesystem
from tickflow.llm.arc import ArcRecord, CorruptSpan, read_arc
from tickflow.llm.archive_files import (
    digest,
    list_archives,
    map_archives,
    open_archive,
    split_http,
    write_archive,
)
from tickflow.llm.warc import serialize_warc_record
from tickflow.operators.joins import join_hot_keys
from tickflow.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "problem": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "http_headers": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    rank: Column | None = None,
) -> DataFrame:
    """Convert the ``.arc`` and ``.arc.gz`` files under ``source`` to ``.warc.gz`` files in the new folder ``target``.

    A file's first record becomes ``warcinfo``, an HTTP or DNS response becomes ``response``, and anything
    else becomes ``resource``. Record IDs derive from the file name and the record's offset and header, so
    reruns produce byte-identical output.

    Among valid HTTP responses with identical payloads of at least ``min_revisit_bytes``, the one with the
    lowest ``rank`` keeps its payload and the others become ``revisit`` records. ``rank`` is an expression over
    the result columns and defaults to the capture time. Nulls rank last, and ties are broken by file and
    offset. Duplicate records and empty payloads get no special handling.

    The result has one row per source record: ``archive``, ``offset``, ``record_id``, ``record_type``
    (before deduplication), ``url``, ``captured_at``, ``http_headers``, ``payload_bytes``, ``payload_digest``
    and ``problem``. A record that does not match its declared length is converted and marked as truncated.
    A corrupt span is skipped and gets a row with only its archive, offset and problem. A folder without
    archives produces an empty folder and no rows.
    """
    if filesystem.exists(spark, target):
        raise FileExistsError(target)
    source, target = (
        filesystem.qualify_path(spark, folder) for folder in (source, target)
    )
    archives_df = list_archives(spark, source, "arc")
    uncompressed_name = regexp_replace("archive", r"\.gz$", "")
    n_archives, n_names = archives_df.agg(
        count("*"), count_distinct(uncompressed_name)
    ).first()
    if n_names < n_archives:
        raise ValueError(
            f"{source} has an archive both plain and gzipped, and both would get the same name"
        )
    filesystem.make_folder(spark, target)

    index_df = materialize(
        map_archives(archives_df, partial(_index_archive, source), _INDEX_SCHEMA)
    )
    revisits_df = _find_revisits(
        index_df, min_revisit_bytes, col("captured_at") if rank is None else rank
    )
    # Add a marker row per file so that files without revisits are converted too. Its null offset sorts first.
    work_items_df = revisits_df.unionByName(archives_df, allowMissingColumns=True)
    sorted_df = work_items_df.repartition(
        max(1, n_archives), "archive"
    ).sortWithinPartitions("archive", "offset")
    converted_df = sorted_df.mapInArrow(
        partial(_convert_archives, source, target), "archive string"
    )
    converted_df.write.format("noop").mode("append").save()
    return index_df


def _find_revisits(index_df: DataFrame, min_bytes: int, rank: Column) -> DataFrame:
    payload_keys = ["payload_digest", "payload_bytes"]
    is_valid_response = (col("http_headers") != "") & col("problem").isNull()
    responses_df = index_df.filter(
        is_valid_response & (col("payload_bytes") >= min_bytes)
    )
    original = min_by(
        struct("record_id", "url", "captured_at"),
        struct(rank.isNull(), rank, "archive", "offset"),
    )
    originals_df = responses_df.groupBy(*payload_keys).agg(
        original.alias("original"), count("*").alias("copies")
    )
    duplicates_df = join_hot_keys(
        responses_df, originals_df.filter(col("copies") > 1), payload_keys
    )
    return duplicates_df.filter(col("record_id") != col("original.record_id")).select(
        "archive", "offset", "original"
    )


def _relative_name(source: str, archive: str) -> str:
    return (
        archive.removeprefix(f"{source}/")
        if archive != source
        else archive.rpartition("/")[2]
    )


def _record_id(name: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {record.offset} {record.header_line.hex()}').urn}>"


def _record_type(record: ArcRecord, http_headers: bytes) -> str:
    if record.url.startswith("filedesc:"):
        return "warcinfo"
    return "response" if http_headers or record.url.startswith("dns:") else "resource"


def _index_archive(source: str, archive: str) -> Iterator[dict]:
    name = _relative_name(source, archive)
    with open_archive(archive) as stream:
        for record in read_arc(stream):
            row = {
                "archive": archive,
                "offset": record.offset,
                "problem": record.problem,
            }
            if not isinstance(record, CorruptSpan):
                headers, payload = split_http(record.block)
                row.update(
                    record_id=_record_id(name, record),
                    record_type=_record_type(record, headers),
                    url=record.url,
                    captured_at=record.captured_at,
                    http_headers=headers.decode("latin-1"),
                    payload_bytes=len(payload),
                    payload_digest=digest(payload),
                )
            yield row


def _convert_archives(
    source: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for archive, archive_rows in groupby(rows, itemgetter("archive")):
        name = _relative_name(source, archive)
        output_path = target + "/" + re.sub(r"\.arc(\.gz)?$", ".warc.gz", name)
        with open_archive(archive) as stream:
            records = (
                record
                for record in read_arc(stream)
                if not isinstance(record, CorruptSpan)
            )
            write_archive(
                output_path,
                _build_warc_records(
                    name, records, (row for row in archive_rows if row["original"])
                ),
            )
        yield pa.record_batch({"archive": [output_path]})


def _build_warc_records(
    name: str, records: Iterator[ArcRecord], revisits: Iterator[dict]
) -> Iterator[bytes]:
    """Merge a file's records with its revisits and yield WARC records. Both inputs must be sorted by offset."""
    revisit = next(revisits, None)
    for record in records:
        original = None
        if revisit and revisit["offset"] == record.offset:
            original = revisit["original"]
            revisit = next(revisits, None)
        yield _to_warc_record(name, record, original)


def _to_warc_record(name: str, record: ArcRecord, original: dict | None) -> bytes:
    headers, payload = split_http(record.block)
    record_type = _record_type(record, headers)
    declared_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": "revisit" if original else record_type,
        "WARC-Record-ID": _record_id(name, record),
        "WARC-Date": record.captured_at,
        "WARC-Truncated": "unspecified" if record.problem else None,
        "Content-Type": (
            "application/http; msgtype=response" if headers else declared_type
        ),
    }
    if record_type != "warcinfo":
        fields["WARC-Target-URI"] = record.url
        fields["WARC-IP-Address"] = record.ip_address
        fields["WARC-Payload-Digest"] = f"sha1:{digest(payload)}"
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = original["captured_at"]
    return serialize_warc_record(fields, headers if original else record.block)
