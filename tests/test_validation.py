"""Hand-written test cases covering the differences between producer and consumer validation."""

import json
import math

import pytest

from tests.support.tables import (
    START_MS,
    timestamp_at,
    collect_column,
    make_df,
    collect_rows,
)
from tickflow.operators.averages import build_average_rows, compute_window_sums
from tickflow.operators.envelopes import flatten_envelopes
from tickflow.operators.frames import get_accepted_frames, validate_frames
from tickflow.operators.messages import classify_messages, read_messages
from tickflow.operators.trades import format_log_lines
from tickflow.schemas.avro_schema import envelope_schema

TRADE = {"c": None, "p": 1.5, "s": "A", "t": START_MS, "v": 2.0}


def make_message(*trades, **fields):
    return json.dumps(
        {"data": list(trades), "type": "trade", **fields}, separators=(",", ":")
    )


# Each case is (payload, producer rejection reason, consumer status, consumer valid trade count).
# The invalid payloads are synthetic.
CASES = [
    (make_message(TRADE, TRADE), None, "ok", 2),
    (make_message(), None, "ok", 0),
    (make_message(TRADE, type="other", extra=1), None, "ok", 1),
    (make_message({**TRADE, "p": -1.0, "v": 0}), None, "ok", 1),
    (make_message({key: TRADE[key] for key in "vtsp"}), None, "ok", 1),
    (json.dumps({"data": [TRADE]}), "missing_field", "ok", 1),
    ('{"type":"ping"}', "missing_field", "rejected", 0),
    ("[1]", "missing_field", "rejected", 0),
    ("{bad", "malformed_json", "rejected", 0),
    (make_message() + make_message(), "malformed_json", "rejected", 0),
    (make_message(TRADE).replace("}]", "},]"), "malformed_json", "rejected", 0),
    (make_message(TRADE).replace("1.5", "01.5"), "malformed_json", "rejected", 0),
    (make_message(data=None), "schema_mismatch", "rejected", 0),
    (
        make_message(TRADE, {key: TRADE[key] for key in "cstv"}),
        "schema_mismatch",
        "failed",
        1,
    ),
    (
        make_message({**TRADE, "p": "abc"}, {**TRADE, "v": None}),
        "schema_mismatch",
        "failed",
        0,
    ),
    (make_message({**TRADE, "p": "1.5"}), "schema_mismatch", "ok", 1),
    (make_message({**TRADE, "t": 1.9}), "schema_mismatch", "ok", 1),
    (make_message({**TRADE, "t": "1.9"}), "schema_mismatch", "failed", 0),
    (make_message({**TRADE, "t": 2**63}), "schema_mismatch", "failed", 0),
    (make_message({**TRADE, "s": None}), "schema_mismatch", "ok", 1),
]


def run_frame_checks(spark, payloads):
    frames = [
        dict(frame_id=frame_id, received_at=timestamp_at(0), frame_text=text)
        for frame_id, text in enumerate(payloads)
    ]
    return validate_frames(make_df(spark, "feed_frames", frames), envelope_schema())


def test_producer_rejects_entire_frame_without_type_coercion(spark):
    assert collect_column(
        run_frame_checks(spark, [case[0] for case in CASES]).drop("document"),
        "reason",
        "frame_id",
    ) == [case[1] for case in CASES]


def test_consumer_coerces_types_and_validates_each_trade(spark):
    records = [
        dict(partition_id=0, msg_offset=offset, payload=case[0].encode())
        for offset, case in enumerate(CASES)
    ]
    statuses = collect_rows(
        classify_messages(
            read_messages(make_df(spark, "topic_records", records))
        ).orderBy("msg_offset")
    )
    assert [(row["status"], row["valid_trades"]) for row in statuses] == [
        case[2:] for case in CASES
    ]


@pytest.mark.parametrize("copies", [1, 5000])
def test_compact_and_reformatted_json_frames_parse_identically(spark, copies):
    prices = [
        0,
        -0.0,
        0.1,
        1e-07,
        1.7976931348623157e30,
        123456789012345678,
        0.30000000000000004,
    ]
    trades = [
        {**TRADE, "p": price, "c": ["1", None], "s": "}],{"} for price in prices
    ] * copies
    frames_df = run_frame_checks(
        spark,
        [
            make_message(*trades),
            json.dumps({"type": "trade", "data": trades}, indent=1),
        ],
    )
    assert collect_column(
        frames_df.selectExpr("frame_id", "plain_text IS NULL AS parsed"),
        "parsed",
        "frame_id",
    ) == [False, True]
    expected = repr(
        {
            "data": [{**trade, "p": float(trade["p"])} for trade in trades],
            "type": "trade",
        }
    )
    envelopes = collect_column(
        get_accepted_frames(frames_df, envelope_schema()), "envelope", "frame_id"
    )
    assert [repr(envelope) == expected for envelope in envelopes] == [True, True]


def test_log_lines_use_shortest_float_representation(spark):
    expected_reprs = {
        2e23: "2e+23",
        5e-324: "5e-324",
        1e-05: "1e-05",
        1.5e-4: "0.00015",
        2.5e7: "25000000.0",
    }
    expected_reprs |= {1e16: "1e+16", -0.0: "-0.0", -math.inf: "-inf", math.nan: "nan"}
    trades = [
        dict(seq=seq, price=price, volume=0.0, trade_ms=1)
        for seq, price in enumerate(expected_reprs)
    ]
    assert collect_column(
        format_log_lines(make_df(spark, "trade_log", trades)), "log_line", "seq"
    ) == [
        f"Trade(symbol='None', price={text}, volume=0.0, timestamp=1, conditions=None)"
        for text in expected_reprs.values()
    ]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    values = [(0, 10.0, 1.0), (14_999, 10.0, 3.0), (15_000, 5.0, 2.0)]
    trades_df = make_df(
        spark,
        "trade_log",
        [dict(symbol="A", trade_ms=t, price=p, volume=v) for t, p, v in values],
    )
    assert collect_column(
        build_average_rows(compute_window_sums(trades_df)),
        "price_volume_multiply",
        "window_start",
    ) == [20.0, 10.0]


def test_identical_trades_get_unique_deterministic_ids(spark):
    envelopes_df = make_df(
        spark,
        "envelopes",
        [dict(envelope_id=envelope_id, trades=[TRADE] * 12) for envelope_id in (1, 11)],
    )
    original_rows, repartitioned_rows = (
        collect_rows(flatten_envelopes(df).orderBy("envelope_id", "pos").select("uuid"))
        for df in (envelopes_df, envelopes_df.repartition(3))
    )
    assert (
        original_rows == repartitioned_rows
        and len({row["uuid"] for row in original_rows}) == 24
    )
