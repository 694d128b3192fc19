"""Serialize WARC 1.1 records (ISO 28500) and read WARC files into a DataFrame."""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tickflow.llm.archive_files import (
    digest,
    list_archives,
    map_archives,
    open_archive,
    read_block,
    split_http,
)

# Maps output columns to the WARC header fields they are copied from.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "ip_address": "warc-ip-address",
    "content_type": "content-type",
    "refers_to_id": "warc-refers-to",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "http_headers": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "intact": pa.bool_(),
    }
)


def serialize_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, adding digest and length headers and omitting fields that are ``None``."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def read_warc(
    spark: SparkSession, directory: str, with_payload: bool = True
) -> DataFrame:
    """Return one row per record in the ``.warc`` and ``.warc.gz`` files under ``directory``.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read. Revisit records have no payload,
    so they get a null size and their declared digest. ``intact`` indicates whether the record matches its
    declared length and SHA-1 digests. A non-WARC file fails the job.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORD_SCHEMA
    )
    records = map_archives(
        list_archives(spark, directory, "warc"),
        partial(_read_records, with_payload),
        schema,
    )
    return records.withColumn("captured_at", col("captured_at").try_cast("timestamp"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from each revisit's referenced record; null for other records."""
    is_revisit = col("refers_to_id").isNotNull()
    originals = records.filter(~is_revisit).select(
        col("record_id").alias("refers_to_id"), struct(*columns).alias("original")
    )
    resolved = (
        records.filter(is_revisit)
        .drop("original")
        .join(originals, "refers_to_id", "left")
    )
    return (
        records.filter(~is_revisit)
        .drop("original")
        .unionByName(resolved, allowMissingColumns=True)
    )


def _read_records(with_payload: bool, archive: str) -> Iterator[dict]:
    with open_archive(archive) as stream:
        while fields := _read_header(stream, archive):
            length = int(fields["content-length"])
            block = read_block(stream, length)
            is_http = fields.get("content-type", "").startswith("application/http")
            headers, payload = split_http(block) if is_http else (b"", block)
            row = {
                column: fields.get(field) for column, field in _HEADER_FIELDS.items()
            }
            block_digest, payload_digest = (
                _parse_sha1_digest(fields, f"warc-{part}-digest")
                for part in ("block", "payload")
            )
            if row["record_type"] == "revisit":
                row.update(payload_digest=payload_digest)
            else:
                row.update(
                    payload_digest=digest(payload),
                    payload_bytes=len(payload),
                    payload=with_payload and payload,
                )
            digests_match = block_digest in (
                None,
                digest(block),
            ) and payload_digest in (None, row["payload_digest"])
            row.update(
                http_headers=headers.decode("latin-1"),
                intact=digests_match and len(block) == length,
            )
            yield dict(row, archive=archive)


def _read_header(stream: BinaryIO, archive: str) -> dict[str, str]:
    """Return the next record's header fields keyed by lower-cased name, or an empty dict at EOF."""
    while (line := stream.readline()).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise ValueError(
            f"{archive} has {line[:40]!r} where a WARC record should begin"
        )
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_sha1_digest(fields: Mapping[str, str], name: str) -> str | None:
    algorithm, _, value = fields.get(name, "").partition(":")
    return value.upper() if algorithm.lower() == "sha1" else None
