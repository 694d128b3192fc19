"""Generate a small random dataset of edge cases: ties, boundary values, nulls, duplicates and hot keys.

All data is synthetic, including the malformed JSON texts and corrupt payloads.
"""

import json
import math
import random
import uuid
from datetime import timedelta

from tests.support import wire
from tests.support.tables import START_MS, timestamp_at, from_epoch_ms

PRIMARY_SYMBOL = "ZORVEX:ABRX-NUMR"
MAX_EPOCH_MS = 253_402_300_799_999
HOUR = 3600

INSTRUMENTS = [
    (PRIMARY_SYMBOL, "ZORVEX", "ABRX", "NUMR"),
    ("ZORVEX:ABRX/NUMR", "ZORVEX", "ABRX", "NUMR"),
    ("B:ABRX-NUMR", "B", "ABRX", "NUMR"),
    ("B:NUMR-INV", "B", "NUMR", "INV"),
    ("B:ＦＡＲ-INV", "B", "FAR", "INV"),
    ("B:🪙-ABRX", "B", "FAR", "ABRX"),
    ("C:FAR-END", "C", "FAR", "END"),
    ("C:LOST-ISLE", "C", "LOST", "ISLE"),
]
SYMBOLS = (
    [PRIMARY_SYMBOL] * 4
    + [row[0] for row in INSTRUMENTS]
    + [PRIMARY_SYMBOL.lower(), f" {PRIMARY_SYMBOL}", "", "O'\"Q\\\n"]
)
EDGE_CASE_NUMBERS = [0.0, -0.0, -2.5, math.nan, math.inf, -math.inf, 1e-5, 1e-4, 2.5e3]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    4_999,
    MAX_EPOCH_MS - 90_000,
    MAX_EPOCH_MS + 1,
    2**63 - 1,
    -(2**63),
]
CONDITION_CODES = [None, None, [], ["1"], ["1", None, "1"], [None], ["", " 1", 'é"場']]

EDGE_CASE_JSON_VALUES = """
    null true false [] [1] ["1",null] [["1"]] ["1",2] {} {"a":1} 7 7.0 -0 -0.0 1.9 -1.9 "" "abc" "1.5"
    "+12" "\\t-3\\n" "1.9" "1." ".5e1" "1e3" "1_000" "0x10" "1d" "١٢" "NaN" "-nan" "+Infinity" "-INF"
    9223372036854775807 9223372036854775808 "9223372036854775808" -9223372036854775808
""".split()
EDGE_CASE_JSON_NUMBERS = [
    "1e3",
    "12.0",
    "1E400",
    "9.223372036854775808e18",
    "0." + "123456789" * 5,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    "{}",
    "{bad",
    '{"type":"ping"}',
    '{"data":[]}',
    '{"data":null,"type":"trade"}',
    '{"data":{},"type":"trade"}',
    '{"data":"[]","type":"trade"}',
    '{"data":[],"type":null}',
    '{"data":[],"type":1}',
    '{"Data":[],"type":"trade"}',
    '{"data":[],"type":"trade"}{"type":"ping"}',
    '{"data":[],"type":"trade"},0]',
    '{"data":[],"type":"trade",}',
    '﻿{"data":[],"type":"trade"}',
    ' \n{"data":1,"type":"trade","data":[]}\r\n',
    '{"data":[null,7,"x",[]],"type":"trade"}',
    '{"data":[{"p":NaN,"s":"A","t":1,"v":1}],"type":"trade"}',
    '{"data":[{"p":"x","s":"A","t":1,"v":1,"p":2,"P":3,"":{"deep":1}}],"type":""}',
]


def generate_dataset(seed: int) -> dict[str, list[dict]]:
    """Generate all tables, duplicating some rows and randomizing row order."""
    rng = random.Random(seed)
    stored_trades = _generate_stored_trades(rng)
    records = _generate_topic_records(rng)
    tables_to_duplicate = {
        "feed_frames": _generate_feed_frames(rng),
        "topic_records": records,
        "envelopes": _generate_envelopes(rng),
        "trade_log": _generate_trade_log(rng),
        "consumer_log": _generate_consumer_log(rng, records),
        "api_requests": _generate_api_requests(rng),
        "subscriptions": _generate_subscriptions(rng),
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        for name, rows in tables_to_duplicate.items()
    }
    tables["stored_trades"] = stored_trades
    tables["trade_lookups"] = _generate_lookups(rng, stored_trades)
    tables["instruments"] = [
        dict(zip(("symbol", "venue", "base_asset", "quote_asset"), row))
        for row in INSTRUMENTS
    ]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_trade_ms(rng: random.Random) -> int:
    """Generate a timestamp on a five-second grid (+/- 1 ms) around the hour, so keys often collide and hit window boundaries."""
    hour = rng.choice([0, 0, 0, 12, 24])
    return (
        START_MS
        + hour * HOUR * 1000
        + 5_000 * rng.randint(-25, 25)
        + rng.choice([0, 0, 0, 1, -1])
    )


def _generate_wire_trade(rng: random.Random) -> dict:
    return {
        "c": rng.choice(CONDITION_CODES),
        "p": _maybe_edge_case(
            rng,
            rng.choice([99.0, 99.5, 100.0, 100.25, 100.5, 101.0, 102.01]),
            EDGE_CASE_NUMBERS,
        ),
        "s": rng.choice(SYMBOLS),
        "t": _maybe_edge_case(rng, _generate_trade_ms(rng), EDGE_CASE_TIMESTAMPS, 0.05),
        "v": _maybe_edge_case(rng, float(rng.randint(1, 9)), EDGE_CASE_NUMBERS),
    }


def _inject_nulls(rng: random.Random, trade: dict) -> dict:
    return {
        key: _maybe_edge_case(rng, value, [None], 0.04) for key, value in trade.items()
    }


def _generate_json_texts(rng: random.Random) -> list[str | None]:
    def build_trade_json(**overrides: str | None) -> str:
        fields = {
            key: json.dumps(value)
            for key, value in {**_generate_wire_trade(rng), "p": 1.5, "v": 2}.items()
        }
        return (
            "{"
            + ",".join(
                f'"{key}":{text}' for key, text in (fields | overrides).items() if text
            )
            + "}"
        )

    override_cases = [
        {key: text} for key in "cpstv" for text in [None, *EDGE_CASE_JSON_VALUES]
    ]
    override_cases += [{key: text} for key in "ptv" for text in EDGE_CASE_JSON_NUMBERS]
    override_cases += [{"p": '"x"', "t": None}, {"v": "null", "t": '"x"'}, *[{}] * 60]
    texts = [
        f'{{"data":[{build_trade_json()},{build_trade_json(**overrides)}],"type":"trade"}}'
        for overrides in override_cases
    ]
    texts += (
        EDGE_CASE_TEXTS * 2
        + [f'{{"data":[{build_trade_json()}]}}']
        + texts[-1:] * 90
        + rng.choices(texts, k=20)
    )
    return rng.sample(texts, len(texts))


def _generate_feed_frames(rng: random.Random) -> list[dict]:
    rows, clock = [], -HOUR
    for index, text in enumerate(_generate_json_texts(rng)):
        clock += rng.choice([0, 0, 1, 30, 60, 60.000001, 200])
        connection_id = _maybe_edge_case(rng, index // 150, [7])
        rows.append(
            dict(
                frame_id=index * 10**9,
                connection_id=connection_id,
                received_at=timestamp_at(clock),
                frame_text=text,
            )
        )
    return rows


def _generate_topic_records(rng: random.Random) -> list[dict]:
    encoded_trade = wire.encode_trade(
        {"c": None, "p": 1.5, "s": "A", "t": START_MS, "v": 2.0}
    )
    suffix = b"\x00" + wire.encode_string("trade")
    valid_payload = b"\x02" + encoded_trade + suffix
    payloads = [
        wire.encode([_generate_wire_trade(rng) for _ in range(rng.randint(0, 5))])
        for _ in range(250)
    ]
    payloads += [
        None if text is None else text.encode() for text in _generate_json_texts(rng)
    ]
    payloads += [
        valid_payload[:-1],
        valid_payload + b"\x00",
        b"\x00\x00\x00\x00\x07" + valid_payload,
        b"\x02\x04" + valid_payload[2:],
    ]
    payloads += [
        valid_payload[:-1] + b"\xff",
        b"\xfe" * 12,
        b'{"data":[],"type":"\xff"}',
    ]
    payloads += [
        b"\x02" + encoded_trade + valid_payload,
        b"\x01" + wire.encode_long(len(encoded_trade)) + encoded_trade + suffix,
    ]
    rows, offsets = [], {0: 2**33, 1: 0, 5: 70}
    for payload in rng.sample(payloads, len(payloads)):
        partition = rng.choice([0, 0, 0, 1, 5])
        offsets[partition] += _maybe_edge_case(rng, 1, [2, 1000])
        seconds = (
            25 * HOUR
            if partition == 5
            else len(rows) // 20 * HOUR + rng.choice([0, 0, 0.5, -2 * HOUR])
        )
        position = dict(partition_id=partition, msg_offset=offsets[partition])
        rows.append(
            dict(
                position,
                topic="trades",
                payload=payload,
                produced_at=timestamp_at(seconds),
            )
        )
    return rows


def _generate_envelopes(rng: random.Random) -> list[dict]:
    def generate_trades() -> list[dict | None]:
        return [
            _maybe_edge_case(
                rng, _inject_nulls(rng, _generate_wire_trade(rng)), [None], 0.04
            )
            for _ in range(rng.randint(0, 4))
        ]

    return [
        dict(
            envelope_id=index * 7,
            received_at=timestamp_at(index),
            msg_type=_maybe_edge_case(rng, "trade", [None, "", "é"]),
            trades=_maybe_edge_case(rng, generate_trades(), [None], 0.04),
        )
        for index in range(200)
    ]


def _generate_trade_log(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(900):
        trade = _inject_nulls(rng, _generate_wire_trade(rng))
        traded_ms = (
            START_MS if trade["t"] in [None, *EDGE_CASE_TIMESTAMPS] else trade["t"]
        )
        delay = rng.choice(
            [0, 0, 1, -1, -60, -61, 60, 75, 75.000001, 24 * HOUR, 24 * HOUR + 0.000001]
        )
        values = dict(
            symbol=trade["s"],
            price=trade["p"],
            volume=trade["v"],
            conditions=trade["c"],
        )
        received_at = from_epoch_ms(traded_ms) + timedelta(seconds=delay)
        rows.append(
            dict(
                values, seq=index**3 - 50, trade_ms=trade["t"], received_at=received_at
            )
        )
    return rows


def _generate_stored_trades(rng: random.Random) -> list[dict]:
    """Generate trades for three symbol groups with independent hourly price levels, and one constant-price symbol."""
    base_prices = {
        (group, hour): rng.uniform(90, 110)
        for group in range(3)
        for hour in range(-15, 28)
    }
    rows = {}
    for _ in range(1500):
        trade = _generate_wire_trade(rng)
        symbol, hour = trade["s"], rng.randint(-14, 26)
        traded_ms = _maybe_edge_case(
            rng,
            START_MS + hour * HOUR * 1000 + rng.randint(0, 9) * 30_000,
            [_generate_trade_ms(rng)],
            0.4,
        )
        base_price = base_prices[
            SYMBOLS.index(symbol) % 3, (traded_ms - START_MS) // (HOUR * 1000)
        ]
        price = (
            0.1
            if symbol == ""
            else _maybe_edge_case(
                rng,
                round(base_price + rng.random()),
                [base_price * 1.5, base_price * 9],
                0.01,
            )
        )
        traded_at = from_epoch_ms(
            _maybe_edge_case(rng, traded_ms, [0, 1_740_000_000], 0.005)
        )
        rows[symbol, traded_at] = dict(
            uuid=str(uuid.UUID(int=rng.getrandbits(128))),
            symbol=symbol,
            trade_conditions=_maybe_edge_case(
                rng,
                wire.compact(trade["c"]),
                ["", "1", '["1",2]', '["1"]x', '[ "\\u0031" ]'],
            ),
            price=_maybe_edge_case(
                rng, float(price), [None, 0.0, -1.0, math.nan, math.inf]
            ),
            volume=_maybe_edge_case(rng, trade["v"], [None]),
            trade_timestamp=traded_at,
            ingest_timestamp=from_epoch_ms(traded_ms)
            + timedelta(microseconds=rng.choice([-1, 0, 999, 10**6]) * hour),
        )
    return list(rows.values())


def _generate_lookups(rng: random.Random, stored_trades: list[dict]) -> list[dict]:
    def sample_timestamp():
        exact_match = rng.choice(stored_trades)["trade_timestamp"]
        return _maybe_edge_case(
            rng,
            exact_match,
            [None, exact_match + timedelta(microseconds=1), timestamp_at(-99 * HOUR)],
            0.3,
        )

    def sample_trade_id():
        exact_match = rng.choice(stored_trades[:30])["uuid"]
        return _maybe_edge_case(
            rng,
            exact_match,
            [None, exact_match.upper(), f" {exact_match}", exact_match[:-1]],
            0.5,
        )

    return [
        dict(
            lookup_id=index,
            kind=_maybe_edge_case(
                rng, rng.choice(["by_id", "time_range", "as_of"]), ["BY_ID"], 0.02
            ),
            uuid=sample_trade_id(),
            symbol=_maybe_edge_case(rng, rng.choice(SYMBOLS), [None, "unknown"]),
            from_time=sample_timestamp(),
            to_time=sample_timestamp(),
        )
        for index in range(600)
    ]


def _generate_consumer_log(rng: random.Random, records: list[dict]) -> list[dict]:
    rows = []
    for index in range(1200):
        record = _maybe_edge_case(rng, rng.choice(records), records[:1], 0.2)
        group = rng.choice(["audit", "audit", "audit", "Audit", "trial"])
        delay = rng.choice([0, 1, 60, -60, 60.000001, -60.000001, 30 * HOUR])
        rows.append(
            dict(
                log_id=index,
                group_name=group,
                partition_id=(
                    9
                    if group == "Audit" and record["partition_id"]
                    else record["partition_id"]
                ),
                msg_offset=record["msg_offset"]
                + _maybe_edge_case(rng, 0, [10**6, -(10**6)]),
                processed_at=record["produced_at"] + timedelta(seconds=delay),
                duration_s=_maybe_edge_case(
                    rng, rng.random(), [None, math.nan, math.inf, -1.0]
                ),
                did_commit=group != "trial" and rng.random() < 0.4,
            )
        )
    return rows


def _generate_api_requests(rng: random.Random) -> list[dict]:
    rows, clock = [], 0
    for index in range(1500):
        clock += _maybe_edge_case(rng, 0, [1] * 12 + [5, 5, 10, 60], 0.12)
        delay = _maybe_edge_case(rng, 0, [0.000001, 1, 60, 200])
        client_id = rng.choice([1, 1, 1, None, None, rng.randint(2, 9)])
        rows.append(
            dict(
                request_id=index * 3,
                client_id=client_id,
                endpoint="/quote",
                requested_at=timestamp_at(clock - delay),
            )
        )
    return rows


def _generate_subscriptions(rng: random.Random) -> list[dict]:
    symbols = [*SYMBOLS[2:9], "", None, "never traded"]
    return [
        dict(
            symbol=symbol,
            origin=rng.choice(["startup", "runtime"]),
            subscribed_at=timestamp_at(rng.choice([-HOUR, 0, 60])),
        )
        for symbol in symbols
    ]
