"""Pure-Python reference implementations of queries that SQL cannot express. Each takes a dataset directory."""

import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import count
from math import isfinite

from tests.support import wire
from tests.support.tables import from_epoch_ms, read_rows

MINUTE = timedelta(seconds=60)
_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def group_by(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _select_columns(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def _to_timestamp(epoch_ms: int | None) -> datetime | None:
    return (
        from_epoch_ms(epoch_ms)
        if epoch_ms is not None and 0 <= epoch_ms <= 253_402_300_799_999
        else None
    )


def _parse_frames(data: str) -> Iterator[tuple[dict, object]]:
    return (
        (frame, wire.parse(frame["frame_text"]))
        for frame in read_rows(data, "feed_frames", "frame_id")
    )


def _decode_records(data: str) -> Iterator[tuple[dict, dict, dict | None]]:
    for record in read_rows(data, "topic_records", "partition_id", "msg_offset"):
        yield _select_columns(
            record, "partition_id", "msg_offset"
        ), record, wire.decode(record["payload"])


def _parse_messages(data: str) -> Iterator[tuple[dict, str, list | None]]:
    for position, record, envelope in _decode_records(data):
        document = envelope or wire.parse(record["payload"])
        encoding = (
            "avro" if envelope else "none" if document is wire.MALFORMED else "json"
        )
        yield position, encoding, wire.get_data_elements(document)


def read_valid_ticks(data: str) -> list[dict]:
    trades = read_rows(data, "stored_trades", "symbol", "trade_timestamp")
    return [
        trade
        for trade in trades
        if trade["price"] is not None
        and isfinite(trade["price"])
        and trade["price"] > 0
    ]


def _upsert(table: dict, trades: Iterable[dict], **extra: object) -> None:
    """Upsert wire-format trades by (symbol, timestamp) in input order; the last write wins."""
    for trade in trades:
        timestamp = _to_timestamp(trade["t"])
        if trade["s"] is not None and timestamp is not None:
            values = dict(
                price=trade["p"],
                volume=trade["v"],
                trade_conditions=wire.compact(trade.get("c")),
            )
            table[trade["s"], timestamp] = dict(
                symbol=trade["s"], trade_timestamp=timestamp, **values, **extra
            )


def _load_stored_table(data: str, **extra: object) -> dict:
    columns = ("symbol", "trade_timestamp", "price", "volume", "trade_conditions")
    rows = read_rows(data, "stored_trades")
    return {
        (row["symbol"], row["trade_timestamp"]): _select_columns(row, *columns) | extra
        for row in rows
    }


def conforming_frames(data: str) -> Iterator[dict]:
    for frame, document in _parse_frames(data):
        if wire.conforms_to_schema(document):
            trades = wire.decode(wire.encode(document["data"]))["data"]
            yield dict(
                _select_columns(frame, "frame_id", "received_at"),
                msg_type=document["type"],
                trades=trades,
            )


def publish_frames(data: str) -> Iterator[dict]:
    for frame in conforming_frames(data):
        payload = wire.encode(frame["trades"], frame["msg_type"])
        yield dict(
            frame_id=frame["frame_id"],
            trade_count=len(frame["trades"]),
            payload_hex=payload.hex(),
        )


def frame_rejects(data: str) -> Iterator[dict]:
    for frame, document in _parse_frames(data):
        if wire.conforms_to_schema(document):
            continue
        has_required_fields = (
            isinstance(document, dict) and {"data", "type"} <= document.keys()
        )
        reason = (
            "malformed_json"
            if document is wire.MALFORMED
            else "schema_mismatch" if has_required_fields else "missing_field"
        )
        invalid_positions = [
            pos
            for pos, element in enumerate(wire.get_data_elements(document) or ())
            if not wire.is_strict_trade(element)
        ]
        yield dict(
            frame_id=frame["frame_id"],
            reason=reason,
            bad_trades=len(invalid_positions),
            first_bad_pos=min(invalid_positions, default=None),
        )


def recover_rejected_frames(data: str) -> Iterator[dict]:
    for frame, document in _parse_frames(data):
        rejected_elements = (
            ()
            if wire.conforms_to_schema(document)
            else wire.get_data_elements(document) or ()
        )
        for pos, element in enumerate(rejected_elements):
            if not wire.fault(element):
                trade = _select_columns(
                    wire.coerce_trade(element), "symbol", "price", "volume", "trade_ms"
                )
                yield dict(trade, frame_id=frame["frame_id"], pos=pos)


def coerce_trades(data: str) -> Iterator[dict]:
    for frame, document in _parse_frames(data):
        for pos, element in enumerate(wire.get_data_elements(document) or ()):
            if isinstance(element, dict):
                defaulted_count = len(set("spvt") - element.keys())
                yield dict(
                    wire.coerce_trade(element),
                    frame_id=frame["frame_id"],
                    pos=pos,
                    defaulted=defaulted_count,
                )


def resent_frames(data: str) -> Iterator[dict]:
    trade_frames = (
        frame
        for frame, document in _parse_frames(data)
        if wire.get_data_elements(document)
    )
    for original, *duplicates in group_by(
        trade_frames, lambda frame: frame["frame_text"]
    ).values():
        for copy_number, duplicate in enumerate(duplicates, start=1):
            yield dict(
                frame_id=duplicate["frame_id"],
                original_frame_id=original["frame_id"],
                copy_number=copy_number,
                same_connection=duplicate["connection_id"] == original["connection_id"],
            )


def schema_drift(data: str) -> Iterator[dict]:
    frame_ids_by_field = defaultdict(list)
    for frame, document in _parse_frames(data):
        for level, value in [
            ("message", document),
            *(("trade", e) for e in wire.get_data_elements(document) or ()),
        ]:
            for name, field in value.items() if isinstance(value, dict) else ():
                json_type = _JSON_TYPES.get(type(field), "number")
                frame_ids_by_field[
                    frame["received_at"].date(), level, name, json_type
                ].append(frame["frame_id"])
    schema_fields = {"message": {"data", "type"}, "trade": set("cpstv")}
    for (day, level, name, json_type), frame_ids in frame_ids_by_field.items():
        counts = dict(
            occurrences=len(frame_ids),
            frame_count=len(set(frame_ids)),
            first_frame_id=min(frame_ids),
        )
        field = dict(
            place=level,
            field_name=name,
            json_type=json_type,
            in_schema=name in schema_fields[level],
        )
        yield dict(counts, received_date=day, **field)


def feed_to_table(data: str) -> Iterable[dict]:
    symbols = {row["symbol"] for row in read_rows(data, "subscriptions")}
    table = {}
    for frame in conforming_frames(data):
        _upsert(table, (trade for trade in frame["trades"] if trade["s"] in symbols))
    return table.values()


def feed_funnel(data: str) -> Iterator[dict]:
    symbols = {row["symbol"] for row in read_rows(data, "subscriptions")}
    stored_by_symbol = group_by(feed_to_table(data), lambda row: row["symbol"])
    published = (
        trade for frame in conforming_frames(data) for trade in frame["trades"]
    )
    for symbol, trades in group_by(published, lambda trade: trade["s"]).items():
        subscribed = trades if symbol in symbols else []
        bad_time_count = sum(_to_timestamp(trade["t"]) is None for trade in subscribed)
        stored_count = len(stored_by_symbol[symbol])
        outcome_counts = dict(
            bad_time=bad_time_count,
            overwritten=len(subscribed) - bad_time_count - stored_count,
            stored=stored_count,
        )
        yield dict(
            outcome_counts,
            symbol=symbol,
            published=len(trades),
            unsubscribed=len(trades) - len(subscribed),
        )


def latest_feed_trades(data: str) -> Iterator[dict]:
    newest_first = sorted(
        feed_to_table(data), key=lambda row: row["trade_timestamp"], reverse=True
    )
    for trades in group_by(newest_first, lambda row: row["symbol"]).values():
        yield from (
            dict(trade, recency=rank) for rank, trade in enumerate(trades[:10], start=1)
        )


def encode_envelopes(data: str) -> Iterator[dict]:
    for row in read_rows(data, "envelopes", "envelope_id"):
        trades = row["trades"]
        is_accepted = None not in (trades, row["msg_type"]) and all(
            t and None not in map(t.get, "pstv") for t in trades
        )
        payload_hex = (
            wire.encode(trades, row["msg_type"]).hex() if is_accepted else None
        )
        yield dict(
            envelope_id=row["envelope_id"],
            accepted=is_accepted,
            payload_hex=payload_hex,
        )


def flatten_envelopes(data: str) -> Iterator[dict]:
    for row in read_rows(data, "envelopes", "envelope_id"):
        for pos, trade in enumerate(row["trades"] or ()):
            if trade:
                values = dict(
                    symbol=trade["s"],
                    trade_conditions=trade["c"],
                    price=trade["p"],
                    volume=trade["v"],
                )
                yield dict(
                    values,
                    envelope_id=row["envelope_id"],
                    pos=pos,
                    trade_timestamp=_to_timestamp(trade["t"]),
                )


def decode_topic_envelopes(data: str) -> Iterator[dict]:
    for position, _, envelope in _decode_records(data):
        msg_type = envelope and envelope["type"]
        yield dict(
            position,
            decoded=bool(envelope),
            msg_type=msg_type,
            trades=wire.get_data_elements(envelope),
        )


def ingest_trade_stream(data: str) -> Iterable[dict]:
    table = {}
    for _, _, envelope in _decode_records(data):
        _upsert(table, wire.get_data_elements(envelope) or ())
    return table.values()


def resume_trade_stream(data: str) -> Iterable[dict]:
    table = _load_stored_table(data, written_by=0)
    for _, record, envelope in _decode_records(data):
        run = 1 if record["produced_at"] < datetime(2025, 3, 4, 12, tzinfo=UTC) else 2
        _upsert(table, wire.get_data_elements(envelope) or (), written_by=run)
    return table.values()


def tail_topic_from_latest(data: str) -> Iterator[dict]:
    records = list(_decode_records(data))
    started_at = datetime(2025, 3, 5, tzinfo=UTC)
    latest_offsets = {
        row["partition_id"]: row["msg_offset"]
        for _, row, _ in records
        if row["produced_at"] < started_at
    }
    for position, record, envelope in records:
        if envelope and record["msg_offset"] > latest_offsets.get(
            record["partition_id"], float("-inf")
        ):
            for pos, trade in enumerate(envelope["data"]):
                values = dict(symbol=trade["s"], price=trade["p"], volume=trade["v"])
                yield dict(
                    position,
                    pos=pos,
                    trade_timestamp=_to_timestamp(trade["t"]),
                    **values,
                )


def stream_running_averages(data: str) -> Iterator[dict]:
    trades = (
        trade
        for _, _, envelope in _decode_records(data)
        for trade in wire.get_data_elements(envelope) or ()
    )
    valid_trades = (
        trade
        for trade in trades
        if isfinite(trade["p"]) and isfinite(trade["v"]) and _to_timestamp(trade["t"])
    )
    for (symbol, start_ms), window_trades in group_by(
        valid_trades, lambda trade: (trade["s"], trade["t"] // 15_000 * 15_000)
    ).items():
        window = dict(
            symbol=symbol,
            window_start=from_epoch_ms(start_ms),
            window_end=from_epoch_ms(start_ms + 15_000),
        )
        yield dict(
            window,
            trade_count=len(window_trades),
            price_volume_multiply=statistics.fmean(
                t["p"] * t["v"] for t in window_trades
            ),
        )


def reconcile_topic_with_table(data: str) -> Iterator[dict]:
    table = _load_stored_table(data)
    for row in ingest_trade_stream(data):
        stored_row = table.get((row["symbol"], row["trade_timestamp"]), {})
        pairs = {
            name: (row[name], stored_row.get(name)) for name in ("price", "volume")
        }
        is_match = all(a == b or (a != a and b != b) for a, b in pairs.values())
        compared_values = {
            f"{source}_{name}": value
            for name in pairs
            for source, value in zip(("topic", "stored"), pairs[name])
        }
        status = "missing" if not stored_row else "same" if is_match else "differs"
        yield dict(
            _select_columns(row, "symbol", "trade_timestamp"),
            status=status,
            **compared_values,
        )


def topic_throughput(data: str) -> Iterator[dict]:
    records = [
        dict(record, envelope=envelope) for _, record, envelope in _decode_records(data)
    ]
    records_by_hour = group_by(
        records, lambda r: r["produced_at"].replace(minute=0, second=0, microsecond=0)
    )
    for hour, hour_records in records_by_hour.items():
        for partition, rows in group_by(
            hour_records, lambda r: r["partition_id"]
        ).items():
            payload_sizes = [len(row["payload"] or b"") for row in rows]
            trade_counts = [
                len(row["envelope"]["data"]) for row in rows if row["envelope"]
            ]
            records_by_second = group_by(
                rows, lambda r: r["produced_at"].replace(microsecond=0)
            )
            yield dict(
                partition_id=partition,
                hour_start=hour,
                record_count=len(rows),
                payload_bytes=sum(payload_sizes),
                largest_payload=max(payload_sizes),
                avro_records=len(trade_counts),
                trade_count=sum(trade_counts),
                peak_per_second=max(map(len, records_by_second.values())),
                hour_share=len(rows) / len(hour_records),
            )


def consume_trades(data: str) -> Iterator[dict]:
    for position, encoding, elements in _parse_messages(data):
        for pos, element in enumerate(elements or ()):
            if not wire.fault(element):
                yield dict(
                    position, pos=pos, encoding=encoding, **wire.coerce_trade(element)
                )


def message_status(data: str) -> Iterator[dict]:
    for position, encoding, elements in _parse_messages(data):
        valid_flags = [not wire.fault(element) for element in elements or ()]
        status = (
            "rejected" if elements is None else "ok" if all(valid_flags) else "failed"
        )
        counts = dict(
            valid_trades=valid_flags.count(True),
            invalid_trades=valid_flags.count(False),
        )
        yield dict(position, encoding=encoding, status=status, **counts)


def stream_consumer_metrics(data: str) -> Iterator[dict]:
    records = list(message_status(data))
    ok_count, failed_count, rejected_count = (
        sum(row["status"] == status for row in records)
        for status in ("ok", "failed", "rejected")
    )
    valid_count = sum(row["valid_trades"] for row in records)
    yield dict(
        messages_processed=ok_count + failed_count,
        errors=failed_count,
        rejected=rejected_count,
        valid_trades=valid_count,
    )


def metrics_at_commits(data: str) -> Iterator[dict]:
    statuses = {
        (row["partition_id"], row["msg_offset"]): row["status"]
        for row in message_status(data)
    }
    log = read_rows(data, "consumer_log", "processed_at", "log_id")
    for rows in group_by(
        log, lambda row: (row["group_name"], row["partition_id"])
    ).values():
        message_count = 0
        error_count = 0
        total_seconds = 0.0
        for row in rows:
            status = statuses.get((row["partition_id"], row["msg_offset"]), "rejected")
            if status != "rejected":
                message_count = message_count + 1
                error_count = error_count + (status == "failed")
                total_seconds += (
                    row["duration_s"]
                    if row["duration_s"] and isfinite(row["duration_s"])
                    else 0
                )
            if row["did_commit"]:
                metrics = dict(
                    messages_processed=message_count,
                    errors=error_count,
                    mean_seconds=total_seconds / max(1, message_count),
                )
                yield _select_columns(
                    row, "log_id", "group_name", "partition_id"
                ) | metrics


def topic_dead_letters(data: str) -> Iterator[dict]:
    for position, encoding, elements in _parse_messages(data):
        if elements is None:
            reason = "undecodable" if encoding == "none" else "invalid_message"
            yield dict(position, pos=-1, reason=reason, field_name=None)
        for pos, element in enumerate(elements or ()):
            if error := wire.fault(element):
                yield dict(position, pos=pos, reason=error[0], field_name=error[1])


def format_trades(data: str) -> Iterator[dict]:
    for row in read_rows(data, "trade_log", "seq"):
        if None not in (row["price"], row["volume"], row["trade_ms"]):
            yield dict(seq=row["seq"], **_format_log_fields(row))


def _format_log_fields(trade: dict) -> dict:
    codes = (
        ", ".join(code for code in trade["conditions"] if code is not None)
        if trade["conditions"]
        else "None"
    )
    template = "Trade(symbol='{symbol}', price={price}, volume={volume}, timestamp={trade_ms}, conditions={codes})"
    return dict(conditions_text=codes, log_line=template.format(**trade, codes=codes))


def log_consumed_trades(data: str) -> Iterator[dict]:
    for trade in consume_trades(data):
        yield _select_columns(
            trade | _format_log_fields(trade),
            "partition_id",
            "msg_offset",
            "pos",
            "log_line",
        )


def catch_up_topic(data: str) -> Iterator[dict]:
    records = sorted(
        _decode_records(data),
        key=lambda record: (record[0]["msg_offset"], record[0]["partition_id"]),
    )
    batch_size = (len(records) + 3) // 4
    for index, (position, _, envelope) in enumerate(records):
        valid_count = sum(
            bool(_to_timestamp(trade["t"]))
            for trade in wire.get_data_elements(envelope) or ()
        )
        yield dict(
            position,
            batch_no=1 + index // batch_size,
            decoded=bool(envelope),
            trade_count=valid_count,
        )


def deliver_to_store(data: str) -> Iterator[dict]:
    def get_window_key(trade: dict) -> tuple:
        timestamp = trade["trade_timestamp"]
        return trade["symbol"], timestamp.replace(
            second=timestamp.second // 15 * 15, microsecond=0
        )

    stored_by_window = group_by(ingest_trade_stream(data), get_window_key)
    for row in stream_running_averages(data):
        window_start = row["window_start"]
        values = _select_columns(row, "symbol", "price_volume_multiply")
        yield dict(
            values,
            ingest_timestamp=window_start,
            stored_count=len(stored_by_window[row["symbol"], window_start]),
        )


def upsert_trades(data: str) -> Iterable[dict]:
    table = _load_stored_table(data, outcome="kept")
    incoming = {}
    for row in read_rows(data, "trade_log", "seq"):
        trade = dict(
            s=row["symbol"],
            p=row["price"],
            v=row["volume"],
            t=row["trade_ms"],
            c=row["conditions"],
        )
        _upsert(incoming, [trade])
    upserted = {
        key: dict(row, outcome="replaced" if key in table else "inserted")
        for key, row in incoming.items()
    }
    return (table | upserted).values()


def throttle_requests(data: str) -> Iterator[dict]:
    admission_times = defaultdict(list)
    for row in read_rows(data, "api_requests", "requested_at", "request_id"):
        window_count = sum(
            row["requested_at"] - admitted_at < MINUTE
            for admitted_at in admission_times[row["client_id"]]
        )
        if window_count < 30:
            admission_times[row["client_id"]].append(row["requested_at"])
        yield dict(
            _select_columns(row, "request_id", "client_id", "requested_at"),
            in_window=window_count,
            admitted=window_count < 30,
        )


def stream_throttle_requests(data: str) -> Iterator[dict]:
    for requests in group_by(
        read_rows(data, "api_requests", "request_id"), lambda row: row["client_id"]
    ).values():
        max_event_time, admission_times = requests[0]["requested_at"], []
        for row in requests:
            max_event_time = max(max_event_time, row["requested_at"])
            is_admitted = (
                sum(
                    max_event_time - admitted_at < MINUTE
                    for admitted_at in admission_times
                )
                < 30
            )
            admission_times += [max_event_time] * is_admitted
            yield dict(
                _select_columns(row, "request_id", "client_id"),
                decided_at=max_event_time,
                admitted=is_admitted,
            )


def delay_requests(data: str) -> Iterator[dict]:
    send_times_by_client = defaultdict(list)
    for row in read_rows(data, "api_requests", "requested_at", "request_id"):
        send_times = send_times_by_client[row["client_id"]]
        requested_at = row["requested_at"]
        send_times.append(
            max(requested_at, send_times[-30] + MINUTE)
            if len(send_times) >= 30
            else requested_at
        )
        request = _select_columns(row, "request_id", "client_id", "requested_at")
        yield dict(
            request,
            sent_at=send_times[-1],
            waited_seconds=(send_times[-1] - requested_at).total_seconds(),
        )


def stream_price_alerts(data: str) -> Iterator[dict]:
    anchor_prices = {}
    for row in read_rows(data, "trade_log", "seq"):
        symbol, price = row["symbol"], row["price"]
        if None not in (symbol, price) and isfinite(price) and price > 0:
            anchor_price = anchor_prices.setdefault(symbol, price)
            if abs(change := price / anchor_price - 1) >= 0.01:
                anchor_prices[symbol] = price
                yield dict(
                    seq=row["seq"],
                    symbol=symbol,
                    price=price,
                    anchor_price=anchor_price,
                    price_change=change,
                )


def price_ema(data: str) -> Iterator[dict]:
    closes = {
        (t["symbol"], t["trade_timestamp"].replace(second=0, microsecond=0)): t["price"]
        for t in read_valid_ticks(data)
    }
    ema_fast, ema_slow = {}, {}
    for (symbol, minute), close in closes.items():
        ema_fast[symbol] = 2 / 13 * close + 11 / 13 * ema_fast.get(symbol, close)
        ema_slow[symbol] = 2 / 27 * close + 25 / 27 * ema_slow.get(symbol, close)
        yield dict(
            symbol=symbol,
            minute_start=minute,
            close_price=close,
            ema_fast=ema_fast[symbol],
            ema_slow=ema_slow[symbol],
        )


def clipped_reference_prices(data: str) -> Iterator[dict]:
    for (symbol, day), trades in group_by(
        read_valid_ticks(data), lambda t: (t["symbol"], t["trade_timestamp"].date())
    ).items():
        inliers = [trade["price"] for trade in trades]
        for rounds in count():
            mean, stddev = statistics.mean(inliers), (
                statistics.stdev(inliers) if len(inliers) > 1 else 0.0
            )
            previous_count, inliers = len(inliers), [
                price for price in inliers if abs(price - mean) <= 3 * stddev
            ]
            if len(inliers) == previous_count:
                break
        counts = dict(
            kept_trades=len(inliers),
            removed_trades=len(trades) - len(inliers),
            rounds=rounds,
        )
        prices = dict(
            reference_price=mean, low_price=min(inliers), high_price=max(inliers)
        )
        yield dict(counts, symbol=symbol, trade_date=day, **prices)


def conversion_rates(data: str) -> Iterator[dict]:
    instruments = read_rows(data, "instruments", "symbol")
    for day, trades in group_by(
        read_valid_ticks(data), lambda trade: trade["trade_timestamp"].date()
    ).items():
        closes, rates = {trade["symbol"]: trade["price"] for trade in trades}, {
            "NUMR": 1.0
        }
        for hops in count(1):
            frontier = {}
            for row in (row for row in instruments if row["symbol"] in closes):
                symbol = row["symbol"]
                base = row["base_asset"]
                quote = row["quote_asset"]
                if quote in rates and base not in rates:
                    frontier.setdefault(base, (symbol, rates[quote] * closes[symbol]))
                if base in rates and quote not in rates:
                    frontier.setdefault(quote, (symbol, rates[base] / closes[symbol]))
            if not frontier:
                break
            for asset, (symbol, rate) in frontier.items():
                rates[asset] = rate
                yield dict(
                    trade_date=day, asset=asset, hops=hops, via_symbol=symbol, rate=rate
                )
