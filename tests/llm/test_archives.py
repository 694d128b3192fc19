"""Round-trip tests for converting ARC v1 and v2 to WARC, using valid and corrupt synthetic archives."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest

from tests.support.tables import collect_rows
from tickflow.llm.arc import CorruptSpan, read_arc
from tickflow.llm.arc_conversion import convert_arc_to_warc
from tickflow.llm.warc import read_warc, resolve_revisits, serialize_warc_record

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
EMBEDDED_HEADERS_PAYLOAD = "é\r\n\r\nWARC/1.1\r\n\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n".encode()
LARGE_PAYLOAD = bytes(range(256)) * 40_000


def make_arc_record(header, block):
    return b"%b %d\n%b\n" % (header.encode(), len(block), block)


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://a.arc 0.0.0.0 19970101000000 text/plain",
        b"1 0 Test\nURL IP-address Archive-date ...\n",
    ),
    make_arc_record(
        "http://a.example/my page 192.0.2.1 19970102030405 text/html; charset=utf-8",
        HTTP_HEADERS + EMBEDDED_HEADERS_PAYLOAD,
    ),
    make_arc_record(
        "http://a.example/empty 192.0.2.1 199701020305 no-type", HTTP_HEADERS
    ),
    make_arc_record(
        "dns:a.example 192.0.2.53 19970102030406 text/dns",
        b"a.example. 60 IN A 192.0.2.1",
    ),
    make_arc_record(
        "ftp://a.example/large 192.0.2.1 19970102030407 no-type", LARGE_PAYLOAD
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://b.arc 0.0.0.0 19960101000000 text/plain 200 - - 0 b.arc",
        b"2 0 Test\nURL IP-address ...\n",
    ),
    make_arc_record(
        "http://b.example/ 192.0.2.2 19960102030405 text/html 200 fac0 - 99 b.arc",
        b"HTTP/1.0 200 OK\n\n" + EMBEDDED_HEADERS_PAYLOAD,
    ),
    *[
        make_arc_record(
            "http://b.example/moved - 19980102030405 text/html 302 - http://c.example/ 300 b.arc",
            HTTP_HEADERS,
        )
    ]
    * 2,
]


def sha1_base32(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse(content):
    return [
        (getattr(record, "url", None), record.problem)
        for record in read_arc(io.BufferedReader(io.BytesIO(content)))
    ]


@pytest.fixture
def crawl(tmp_path):
    crawl_dir = tmp_path / "old crawl"
    (crawl_dir / "1996").mkdir(parents=True)
    (crawl_dir / "a.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (crawl_dir / "1996" / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    (crawl_dir / "notes.txt").write_text("no archive")
    return str(crawl_dir)


def test_arc_v1_and_v2_round_trip_through_warc(spark, crawl, tmp_path):
    index = convert_arc_to_warc(spark, crawl, str(tmp_path / "new"))
    rows = collect_rows(
        resolve_revisits(read_warc(spark, str(tmp_path / "new")), "url", "payload")
    )
    assert {row["record_id"] for row in rows} == {
        row.record_id for row in index.filter("problem IS NULL").collect()
    }
    assert len(rows) == 9 and all(row["intact"] for row in rows)
    captures = [
        (row["url"], row["record_type"], (row["original"] or row)["payload"])
        for row in rows
        if row["url"]
    ]
    assert sorted(captures) == [
        ("dns:a.example", "response", b"a.example. 60 IN A 192.0.2.1"),
        ("ftp://a.example/large", "resource", LARGE_PAYLOAD),
        ("http://a.example/empty", "response", b""),
        ("http://a.example/my%20page", "revisit", EMBEDDED_HEADERS_PAYLOAD),
        ("http://b.example/", "response", EMBEDDED_HEADERS_PAYLOAD),
        *[("http://b.example/moved", "revisit", b"")] * 2,
    ]
    [page] = (row for row in rows if row["url"] == "http://a.example/my%20page")
    assert page["captured_at"] == datetime(1997, 1, 2, 3, 4, 5, tzinfo=UTC)
    assert (page["ip_address"], page["payload_digest"]) == (
        "192.0.2.1",
        sha1_base32(EMBEDDED_HEADERS_PAYLOAD),
    )
    assert page["http_headers"] == HTTP_HEADERS.decode()


def test_conversion_is_deterministic_and_never_overwrites(spark, crawl, tmp_path):
    for name in ("one", "two"):
        convert_arc_to_warc(spark, crawl, str(tmp_path / name), min_revisit_bytes=1)
    first, second = (
        (tmp_path / name / "1996" / "b.warc.gz").read_bytes() for name in ("one", "two")
    )
    assert first == second and b"revisit" not in gzip.decompress(first)
    assert gzip.decompress(first).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:"
    )
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(spark, crawl, str(tmp_path / "one"))


def test_reader_reports_corruption_and_reads_subsequent_records():
    file_header = [("filedesc://a.arc", None)]
    valid_record = ("dns:a.example", None)
    invalid_date = make_arc_record(
        "http://a.example/ 192.0.2.1 19971302030405 text/html", b"lost\nlines"
    )
    too_short = b"http://a.example/ 192.0.2.1 19970102030405 text/html 2\nlonger\n"
    assert parse(ARC_V1_RECORDS[0] + invalid_date + ARC_V1_RECORDS[3]) == [
        *file_header,
        (None, "unreadable header"),
        valid_record,
    ]
    assert parse(ARC_V1_RECORDS[0] + too_short + ARC_V1_RECORDS[3])[1::2] == [
        ("http://a.example/", "wrong length"),
        valid_record,
    ]
    too_long = too_short.replace(b" 2\n", b" 999999999999999\n")
    assert parse(ARC_V1_RECORDS[0] + too_long)[1:] == [
        ("http://a.example/", "cut short")
    ]
    assert parse(ARC_V1_RECORDS[3]) == [(None, "unknown version")] and parse(b"") == []
    assert parse(b"".join([*ARC_V2_RECORDS[:2], ARC_V1_RECORDS[0], ARC_V1_RECORDS[3]]))[
        1:
    ] == [("http://b.example/", None), *file_header, valid_record]
    truncated = gzip.GzipFile(
        fileobj=io.BytesIO(
            gzip.compress(ARC_V1_RECORDS[0]) + gzip.compress(ARC_V1_RECORDS[4])[:500]
        )
    )
    assert list(read_arc(truncated))[-1] == CorruptSpan(
        len(ARC_V1_RECORDS[0]) + ARC_V1_RECORDS[4].index(b"\n") + 1,
        "broken compression",
    )


def test_flags_truncated_and_corrupted_records(spark, tmp_path):
    (tmp_path / "cut.arc").write_bytes(ARC_V1_RECORDS[0] + ARC_V1_RECORDS[1][:-9])
    convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "new"))
    corrupted = serialize_warc_record({"WARC-Type": "resource"}, b"abc").replace(
        b"abc", b"abd"
    )
    (tmp_path / "new" / "changed.warc").write_bytes(corrupted)
    assert set(
        read_warc(spark, str(tmp_path / "new"))
        .select("record_type", "truncated", "intact")
        .collect()
    ) == {
        ("warcinfo", None, True),
        ("response", "unspecified", True),
        ("resource", None, False),
    }


def test_directory_without_archives_produces_no_records(spark, tmp_path):
    assert convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "new")).count() == 0
    assert read_warc(spark, str(tmp_path / "new")).count() == 0
