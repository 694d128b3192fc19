"""Parser for ARC files, the web crawl format that preceded WARC.

A file starts with a ``filedesc:`` record whose first number is the format version. Each record is
one header line, whose fields depend on that version, followed by a block of the declared length.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from tickflow.llm.archive_files import read_block

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the IP address and the date.
_COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{8,17}) (?P<type>.*?)"
)
_LENGTH = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH),
    2: re.compile(
        _COMMON_FIELDS
        + rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<redirect>\S+) \d+ \S+"
        + _LENGTH
    ),
}
_MAX_LINE_BYTES = 16 * 1024**2


@dataclass(frozen=True)
class ArcRecord:
    """A record at ``offset`` in the decompressed file. ``problem`` is set if its length is not as declared."""

    offset: int
    header_line: bytes
    url: str
    ip_address: str | None
    captured_at: str
    content_type: str
    block: bytes
    problem: str | None


@dataclass(frozen=True)
class CorruptSpan:
    """A byte range of a file that contains no parsable record."""

    offset: int
    problem: str


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSpan]:
    """Yield a file's records. After an unreadable header line, go on with the next readable one."""
    version, offset, skipping = None, 0, False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            start, offset = offset, offset + len(line)
            if line.isspace():
                continue
            if line.startswith(b"filedesc:"):
                version = {b"1": 1, b"2": 2}.get(stream.peek(1)[:1])
            header = version and _HEADER_PATTERNS[version].fullmatch(line)
            captured_at = header and _to_iso_date(header["date"])
            if not captured_at:
                if not skipping:
                    yield CorruptSpan(
                        start, "unreadable header" if version else "unknown version"
                    )
                skipping = True
                continue
            block, skipping = read_block(stream, int(header["length"])), False
            offset += len(block)
            yield ArcRecord(
                offset=start,
                header_line=line,
                url=_percent_encode(header["url"]),
                ip_address=(
                    None
                    if header["ip"] in (b"-", b"0", b"0.0.0.0")
                    else header["ip"].decode()
                ),
                captured_at=captured_at,
                content_type=" ".join(map(_percent_encode, header["type"].split())),
                block=block,
                problem=_check_record_length(stream, header, block),
            )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield CorruptSpan(offset, "broken compression")


def _to_iso_date(digits: bytes) -> str | None:
    """Convert ``YYYYMMDDhhmmss`` in UTC to ISO 8601. Missing time digits default to zero."""
    padded = digits.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{padded[:8]}T{padded[8:14]}").isoformat() + "Z"
    except ValueError:
        return None


def _percent_encode(field: bytes) -> str:
    return re.sub(rb"[^!-~]", lambda match: b"%%%02X" % match[0][0], field).decode()


def _check_record_length(
    stream: BinaryIO, header: re.Match, block: bytes
) -> str | None:
    if len(block) < int(header["length"]):
        return "cut short"
    # ARC writers differ on whether the first record's length includes its trailing newline.
    if not header["url"].startswith(b"filedesc:") and stream.peek(1)[:1] not in (
        b"",
        b"\n",
        b"\r",
    ):
        return "wrong length"
    return None
