"""Tests for the Avro codec: known payloads, Apache Avro compatibility, round trips and corrupt payloads."""

import json
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type

from tests.support import wire
from tests.support.tables import collect_column, explain_plan, read_rows
from tickflow.functions.avro_decoding import decode_avro, decode_avro_by_version
from tickflow.functions.avro_encoding import encode_avro
from tickflow.schemas.avro_schema import (
    envelope_schema,
    load_schema,
    parse_schema,
    to_spark_type,
)
from tickflow.session import temporary_settings
from tickflow.settings import SettingError

TRADE = {"c": None, "p": 1.5, "s": "A", "t": 1, "v": 2.0}
KNOWN_PAYLOADS = [
    ([], "000a7472616465"),
    ([TRADE], "0202000000000000f83f0241020000000000000040000a7472616465"),
    (
        [{**TRADE, "c": []}],
        "020000000000000000f83f0241020000000000000040000a7472616465",
    ),
    (
        [{**TRADE, "c": ["1", None], "t": 1704067200123}],
        "0200040202310000000000000000f83f0241f6d18fa598630000000000000040000a7472616465",
    ),
]
ALL_TYPES_SCHEMA = parse_schema("""{"type": "record", "name": "Outer", "fields": [
    {"name": "flag", "type": "boolean"},
    {"name": "grid", "type": {"type": "array", "items": {"type": "array", "items": "int"}}},
    {"name": "parts", "type": {"type": "array", "items": ["null", {"type": "record", "name": "Inner", "fields": [
        {"name": "ratio", "type": "float"},
        {"name": "on", "type": ["boolean", "null"]},
        {"name": "total", "type": {"type": "long"}},
        {"name": "text", "type": "string"}
    ]}]}}
]}""")
PART_STRATEGY = st.fixed_dictionaries(
    {
        "ratio": st.floats(width=32),
        "on": st.none() | st.booleans(),
        "total": st.integers(-(2**63), 2**63 - 1),
        "text": st.text(max_size=80),
    }
)
MESSAGE_STRATEGY = st.fixed_dictionaries(
    {
        "flag": st.booleans(),
        "grid": st.lists(
            st.lists(st.integers(-(2**31), 2**31 - 1), max_size=3), max_size=3
        ),
        "parts": st.lists(st.none() | PART_STRATEGY, max_size=4),
    }
)


def encode_all(spark, messages, schema):
    values = pa.array(messages, to_arrow_type(to_spark_type(schema)))
    df = spark.createDataFrame(
        pa.table({"id": range(len(messages)), "message": values})
    ).coalesce(1)
    return collect_column(
        df.select("id", encode_avro("message", schema).alias("payload")),
        "payload",
        "id",
    )


def decode_all(spark, payloads, schema):
    df = spark.createDataFrame(
        pa.table(
            {"id": range(len(payloads)), "payload": pa.array(payloads, pa.binary())}
        )
    )
    return collect_column(
        df.coalesce(1).select("id", decode_avro("payload", schema).alias("value")),
        "value",
        "id",
    )


def round_trip_with_apache_avro(spark, payload, schema):
    """Decode and re-encode a payload with the Java Avro library that ships with Spark."""
    avro = spark._jvm.org.apache.avro
    java_schema = avro.Schema.Parser().parse(json.dumps(schema))
    decoder = avro.io.DecoderFactory.get().binaryDecoder(payload, None)
    output = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output, None)
    avro.generic.GenericDatumWriter(java_schema).write(
        avro.generic.GenericDatumReader(java_schema).read(None, decoder), encoder
    )
    return bytes(output.toByteArray())


def test_encodes_and_decodes_known_payloads(spark):
    messages = [{"data": trades, "type": "trade"} for trades, _ in KNOWN_PAYLOADS]
    payloads = [bytes.fromhex(payload_hex) for _, payload_hex in KNOWN_PAYLOADS]
    assert encode_all(spark, messages, envelope_schema()) == payloads
    assert decode_all(spark, payloads, envelope_schema()) == messages


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(MESSAGE_STRATEGY, min_size=1, max_size=8), st.sampled_from([1, 100]))
def test_all_types_round_trip_and_match_apache_avro(spark, messages, copies):
    payloads = encode_all(spark, messages, ALL_TYPES_SCHEMA)
    assert [
        round_trip_with_apache_avro(spark, payload, ALL_TYPES_SCHEMA)
        for payload in payloads
    ] == payloads
    decoded = decode_all(spark, payloads * copies, ALL_TYPES_SCHEMA)
    assert json.dumps(decoded, sort_keys=True) == json.dumps(
        messages * copies, sort_keys=True
    )


def test_message_with_null_in_required_field_encodes_to_null(spark):
    invalid_trades = [None, *({**TRADE, key: None} for key in "pstv")]
    messages = [{"data": [TRADE, trade], "type": "trade"} for trade in invalid_trades]
    messages += [None, {"data": None, "type": "trade"}, {"data": [], "type": None}]
    assert encode_all(spark, messages, envelope_schema()) == [None] * len(messages)


@pytest.mark.parametrize("copies", [1, 100])
def test_decodes_arrays_with_multiple_blocks_and_negative_counts(spark, copies):
    code = b"\x02" + wire.encode_string("1")
    codes = (
        b"\x00" + b"\x01" + wire.encode_long(len(code)) + code + b"\x02\x00" + b"\x00"
    )
    trade = codes + wire.encode_trade(TRADE)[1:]
    payload = (
        b"\x02"
        + trade
        + b"\x03"
        + wire.encode_long(2 * len(trade))
        + trade * 2
        + b"\x00"
        + wire.encode_string("")
    )
    expected = {"data": [{**TRADE, "c": ["1", None]}] * 3, "type": ""}
    assert (
        decode_all(spark, [payload] * copies, envelope_schema()) == [expected] * copies
    )


@pytest.mark.parametrize("count", [40, 6000])
def test_corrupt_payload_does_not_affect_other_rows(spark, sample_data, count):
    rng = random.Random(count)
    original_payloads = [
        record["payload"]
        for record in read_rows(sample_data, "topic_records")
        if record["payload"]
    ]
    payloads = [None, b""]
    for payload in rng.choices(original_payloads, k=count):
        # Inject synthetic corruption: replace bytes, drop them, or expand them into long varints.
        index = rng.randrange(len(payload))
        patch = rng.choice(
            [
                b"",
                b"\x01",
                b"\x04",
                b"\xff",
                b"\xff" * 9 + b"\x01",
                b"\x80" * 10,
                rng.randbytes(1),
            ]
        )
        payloads.append(
            rng.choice(
                [
                    payload,
                    payload[:index],
                    payload[:index] + patch + payload[index + 1 :],
                ]
            )
        )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        decoded = decode_all(spark, payloads, envelope_schema())
    assert list(map(repr, decoded)) == [
        repr(wire.decode(payload)) for payload in payloads
    ]


@pytest.mark.parametrize(
    ("payload", "batch_rows", "batches"),
    [
        (wire.encode([], "x" * 1000), 1000, 30),
        (wire.encode([], "x" * 1000), 30_000, 1),
        (None, 10_000, 200),
    ],
    ids=["many batches", "one large batch", "only nulls"],
)
def test_decoding_memory_is_bounded_regardless_of_batching(
    monkeypatch, spark, payload, batch_rows, batches
):
    captured_functions = []
    original_arrow_udf = arrow_udf

    def spy_arrow_udf(return_type):
        return lambda function: captured_functions.append(
            function
        ) or original_arrow_udf(function, return_type)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    decode_avro("payload", envelope_schema())
    [decode], batch = captured_functions, pa.array([payload] * batch_rows, pa.binary())
    tracemalloc.start()
    try:
        row_count = sum(map(len, decode(iter([batch] * batches))))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row_count == batch_rows * batches
    assert peak_bytes < 120 * 1024**2


def test_splitting_large_batch_preserves_row_alignment(spark):
    lengths = [0, 5 * 1024**2, *range(50_000, 50_150), 1]
    messages = [
        {"data": [{**TRADE, "t": length}], "type": "x" * length} for length in lengths
    ]
    payloads = [wire.encode(message["data"], message["type"]) for message in messages]
    assert decode_all(spark, [None, *payloads, None], envelope_schema()) == [
        None,
        *messages,
        None,
    ]

    df = spark.createDataFrame(
        pa.table({"id": range(len(payloads)), "payload": payloads})
    ).coalesce(1)
    by_version = decode_avro_by_version(
        "payload", col("id") % 3, dict.fromkeys((1, 2), envelope_schema())
    )
    expected = [
        {str(v): message if v == i % 3 else None for v in (1, 2)}
        for i, message in enumerate(messages)
    ]
    assert (
        collect_column(df.select("id", by_version.alias("value")), "value", "id")
        == expected
    )


def test_filter_on_decoded_column_does_not_decode_twice(spark):
    payloads_df = spark.range(1).select(
        col("id").cast("string").cast("binary").alias("payload")
    )
    decoded_df = payloads_df.select(
        decode_avro("payload", envelope_schema()).alias("value")
    )
    assert (
        explain_plan(decoded_df.where("value IS NOT NULL")).count(") ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "text",
    [
        "not json",
        '"string"',
        '{"type": "record", "name": "R"}',
        '{"type": "record", "name": "R", "fields": [{"name": "x", "type": ["int", "string"]}]}',
        '{"type": "record", "name": "R", "fields": [{"name": "x", "type": {"type": "map", "values": "int"}}]}',
    ],
)
def test_rejects_invalid_or_unsupported_schemas(text):
    with pytest.raises(SettingError):
        parse_schema(text)


def test_missing_schema_file_raises_setting_error(tmp_path):
    with pytest.raises(SettingError, match="cannot read"):
        load_schema(str(tmp_path / "absent.avsc"))
