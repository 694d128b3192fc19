"""Tests for schema evolution: reading payloads with different schema versions into one table."""

import json
import struct
from copy import deepcopy

import pytest

from tests.support import wire
from tests.support.tables import (
    START_MS,
    assert_same_rows,
    timestamp_at,
    collect_column,
    append_file,
    make_df,
    explain_plan,
)
from tickflow.operators.evolution import decode_versions, version_header
from tickflow.schemas.avro_schema import envelope_schema, get_trade_schema
from tickflow.schemas.registry import SchemaRegistry
from tickflow.settings import SettingError
from tickflow.sources.topics import FolderTopic
from tickflow.streaming.runner import Progress
from tickflow.streaming.versioned import start_versioned_ingest, versioned_trades_table
from tickflow.tables.quarantine import dead_letters_table


def extend_schema(*fields):
    schema = deepcopy(envelope_schema())
    get_trade_schema(schema)["fields"] += fields
    return schema


SCHEMA_V2 = extend_schema(
    {"name": "exchange", "type": "string", "default": ""},
    {"name": "lots", "type": "int", "default": 1},
    {"name": "dropped", "type": "boolean", "default": False},
)
SCHEMA_V3 = extend_schema(
    {"name": "lots", "type": "double", "default": 1},
    {
        "name": "venue",
        "aliases": ["exchange"],
        "type": ["null", "string"],
        "default": None,
    },
)


def make_record(offset, header, added_fields=b""):
    trade = (
        wire.encode_trade(
            {"c": None, "p": 1.5, "s": "A", "t": START_MS + offset, "v": 2.0}
        )
        + added_fields
    )
    payload = header + wire.encode_array([trade]) + wire.encode_string("trade")
    return dict(
        partition_id=0,
        msg_offset=offset,
        topic="trades",
        payload=payload,
        produced_at=timestamp_at(0),
    )


def test_fields_are_renamed_widened_defaulted_and_dropped(spark, tmp_path):
    for version, schema in enumerate(
        (envelope_schema(), SCHEMA_V2, SCHEMA_V3), start=1
    ):
        (tmp_path / f"{version}.avsc").write_text(json.dumps(schema))
    registry = SchemaRegistry.from_folder(str(tmp_path))
    records = [
        make_record(0, b""),
        make_record(1, version_header(1)),
        make_record(
            2,
            version_header(2),
            wire.encode_string("X") + wire.encode_long(7) + b"\x01",
        ),
        make_record(
            3,
            version_header(3),
            struct.pack("<d", 0.5) + b"\x02" + wire.encode_string("Y"),
        ),
        make_record(4, version_header(9)),
        make_record(5, version_header(2)),
    ]
    topic = FolderTopic(append_file(tmp_path, "topic_records", records))
    table_dir = f"{tmp_path}/table"
    quarantine_dir = f"{tmp_path}/bad"

    start_versioned_ingest(
        spark,
        topic,
        registry,
        table_dir,
        quarantine_dir,
        Progress(f"{tmp_path}/progress"),
    ).awaitTermination()

    columns = ("source_offset", "schema_version", "lots", "venue")
    expected = [
        (0, 1, 1.0, None),
        (1, 1, 1.0, None),
        (2, 2, 7.0, "X"),
        (3, 3, 0.5, "Y"),
    ]
    actual_df = versioned_trades_table(table_dir, registry).read(spark).select(*columns)
    assert_same_rows(actual_df, [dict(zip(columns, values)) for values in expected])
    assert collect_column(
        dead_letters_table(quarantine_dir).read(spark), "msg_offset", "msg_offset"
    ) == [4, 5]


def test_all_versions_share_one_python_worker_per_task(spark):
    registry = SchemaRegistry(
        {1: envelope_schema(), 2: SCHEMA_V2, **dict.fromkeys(range(3, 9), SCHEMA_V3)}
    )
    records = [
        make_record(0, b""),
        make_record(
            1,
            version_header(2),
            wire.encode_string("X") + wire.encode_long(7) + b"\x01",
        ),
        make_record(
            2,
            version_header(8),
            struct.pack("<d", 0.5) + b"\x02" + wire.encode_string("Y"),
        ),
        make_record(3, version_header(5)),
        {**make_record(4, b""), "payload": None},
    ]

    decoded_df = decode_versions(make_df(spark, "topic_records", records * 2), registry)

    assert (
        explain_plan(decoded_df.filter("envelope IS NOT NULL")).count(
            ") ArrowEvalPython"
        )
        == 1
    )
    columns = ("msg_offset", "schema_version", "lots", "venue")
    expected = [(0, 1, [1.0], [None]), (1, 2, [7.0], ["X"]), (2, 8, [0.5], ["Y"])]
    expected += [(3, 5, None, None), (4, 1, None, None)]
    actual_df = decoded_df.select(
        "msg_offset", "schema_version", "envelope.data.lots", "envelope.data.venue"
    )
    assert_same_rows(actual_df, [dict(zip(columns, values)) for values in expected])


@pytest.mark.parametrize(
    ("older", "newer"),
    [
        (envelope_schema(), extend_schema({"name": "lots", "type": "int"})),
        (SCHEMA_V3, SCHEMA_V2),
        (SCHEMA_V3, extend_schema({"name": "venue", "type": "string"})),
    ],
    ids=["added without a default", "narrowed", "no longer optional"],
)
def test_rejects_backward_incompatible_schema(spark, older, newer):
    with pytest.raises(SettingError):
        decode_versions(
            make_df(spark, "topic_records", []), SchemaRegistry({1: older, 2: newer})
        )
