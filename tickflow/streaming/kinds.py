"""Registry mapping each kind of streaming table to a factory that takes the table's location."""

from functools import partial

from tickflow.streaming import (
    aggregates,
    audit,
    consumer,
    processor,
    sequential,
    state,
    trade_filters,
)
from tickflow.tables import market, quarantine

STREAM_TABLES = {
    "alerts": sequential.alerts_table,
    "anomalies": sequential.scores_table,
    "averages": market.averages_table,
    "bars": aggregates.bars_table,
    "bursts": aggregates.bursts_table,
    "consumed": consumer.consumed_trades_table,
    "dead-letters": quarantine.dead_letters_table,
    "decisions": sequential.decisions_table,
    "deduplicated": trade_filters.lossless_table,
    "overdue": audit.overdue_table,
    "rejected-frames": quarantine.rejected_frames_table,
    "seen-frames": partial(state.ledger_table, state.FEED_FRAME_KEY),
    "seen-records": partial(state.ledger_table, state.TOPIC_RECORD_KEY),
    "seen-requests": partial(state.ledger_table, state.API_REQUEST_KEY),
    "seen-trades": partial(state.ledger_table, state.LOGGED_TRADE_KEY),
    "subscribed": trade_filters.subscribed_table,
    "tail": processor.decoded_trades_table,
}
