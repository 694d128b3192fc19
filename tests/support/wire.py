"""Per-message reference implementation of the envelope's wire formats, independent of the library code."""

import io
import json
import math
import re
import struct

MALFORMED = object()
_WHITE_SPACE = " \t\n\r\f\v"


def encode_long(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    groups = [
        zigzag >> shift & 0x7F for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([*(group | 0x80 for group in groups[:-1]), groups[-1]])


def encode_string(text: str) -> bytes:
    return encode_long(len(text.encode())) + text.encode()


def encode_array(items: list[bytes]) -> bytes:
    return (encode_long(len(items)) + b"".join(items) if items else b"") + b"\x00"


def encode_trade(trade: dict) -> bytes:
    codes = [
        b"\x00" if code is None else b"\x02" + encode_string(code)
        for code in trade.get("c") or ()
    ]
    price, volume = (
        struct.pack("<d", math.nan if trade[key] != trade[key] else trade[key])
        for key in "pv"
    )
    conditions = b"\x02" if trade.get("c") is None else b"\x00" + encode_array(codes)
    return (
        conditions
        + price
        + encode_string(trade["s"])
        + encode_long(trade["t"])
        + volume
    )


def encode(trades: list[dict], msg_type: str = "trade") -> bytes:
    return encode_array([encode_trade(trade) for trade in trades]) + encode_string(
        msg_type
    )


def decode(payload: bytes | None) -> dict | None:
    """Return the decoded envelope, or None if the payload is not exactly one Avro datum."""
    stream = io.BytesIO(payload or b"")

    def read_bytes(count: int) -> bytes:
        if not 0 <= count <= len(payload or b"") - stream.tell():
            raise ValueError("cut off")
        return stream.read(count)

    def read_long() -> int:
        groups = [read_bytes(1)[0]]
        while groups[-1] & 0x80:
            groups.append(read_bytes(1)[0])
        zigzag = sum((group & 0x7F) << 7 * index for index, group in enumerate(groups))
        if len(groups) > 10 or zigzag >= 2**64:
            raise ValueError("too long")
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    def read_string() -> str:
        return read_bytes(read_long()).decode()

    def read_double() -> float:
        return struct.unpack("<d", read_bytes(8))[0]

    def read_array(read_item) -> list:
        values = []
        while count := read_long():
            if count < 0:
                read_long()
            values += [read_item() for _ in range(abs(count))]
        return values

    def read_union(*branches):
        return dict(enumerate(branches))[read_long()]()

    def read_trade() -> dict:
        codes = read_union(
            lambda: read_array(lambda: read_union(lambda: None, read_string)),
            lambda: None,
        )
        return {
            "c": codes,
            "p": read_double(),
            "s": read_string(),
            "t": read_long(),
            "v": read_double(),
        }

    try:
        envelope = {"data": read_array(read_trade), "type": read_string()}
    except (ValueError, KeyError):
        return None
    return None if stream.read() else envelope


def parse(text: str | bytes | None) -> object:
    """Parse ``text`` as a single JSON value, returning ``MALFORMED`` on failure."""
    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text, parse_constant=int
        )
    except (ValueError, TypeError):
        return MALFORMED


def get_data_elements(document: object) -> list | None:
    data = document.get("data") if isinstance(document, dict) else None
    return data if isinstance(data, list) else None


def is_condition_list(value: object) -> bool:
    return isinstance(value, list) and all(
        code is None or isinstance(code, str) for code in value
    )


def is_strict_trade(element: object) -> bool:
    return (
        isinstance(element, dict)
        and isinstance(element.get("s"), str)
        and all(type(element.get(key)) in (int, float) for key in "pv")
        and type(element.get("t")) is int
        and as_integer(element["t"]) is not None
        and (element.get("c") is None or is_condition_list(element["c"]))
    )


def conforms_to_schema(document: object) -> bool:
    data = get_data_elements(document)
    return (
        data is not None
        and isinstance(document.get("type"), str)
        and all(map(is_strict_trade, data))
    )


def as_double(value: object) -> float | None:
    if isinstance(value, str) and not re.fullmatch(
        r"[0-9A-Za-z.+-]+", value.strip(_WHITE_SPACE)
    ):
        return None
    try:
        return float(value)
    except (ValueError, TypeError):
        return None


def as_integer(value: object) -> int | None:
    if isinstance(value, str) and not re.fullmatch(
        r"[+-]?[0-9]+", value.strip(_WHITE_SPACE)
    ):
        return None
    try:
        number = int(value)
    except (ValueError, TypeError, OverflowError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def compact(value: object) -> str | None:
    return (
        None
        if value is None
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def coerce_trade(element: dict) -> dict:
    symbol = element.get("s", "")
    return {
        "symbol": symbol if isinstance(symbol, str) else compact(symbol),
        "price": as_double(element.get("p", 0)),
        "volume": as_double(element.get("v", 0)),
        "trade_ms": as_integer(element.get("t", 0)),
        "conditions": element["c"] if is_condition_list(element.get("c")) else None,
    }


def fault(element: object) -> tuple[str, str | None] | None:
    """Return ``(reason, field)`` if the element fails lenient validation, otherwise None."""
    if not isinstance(element, dict):
        return "not_an_object", None
    for key in "spvt":
        if key not in element:
            return "missing_field", key
    for key, convert in (("p", as_double), ("v", as_double), ("t", as_integer)):
        if convert(element[key]) is None:
            return "bad_value", key
    return None
