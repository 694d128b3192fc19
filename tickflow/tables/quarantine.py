"""Dead-letter tables. Each stores a rejected input once, with its source position and rejection reason."""

from tickflow.sources.dataset import SCHEMAS
from tickflow.sources.topics import POSITION_COLUMNS
from tickflow.tables.insert_only import InsertOnlyTable


def rejected_frames_table(location: str) -> InsertOnlyTable:
    """Define the table of frames rejected by the producer."""
    return InsertOnlyTable(
        location=location,
        columns="""
            frame_id bigint, reason string, bad_trades int, first_bad_pos int, frame_text string,
            received_at timestamp
        """,
        key=("frame_id",),
        time_column="received_at",
    )


def dead_letters_table(location: str) -> InsertOnlyTable:
    """Define the table of invalid topic payloads and invalid trades from otherwise valid payloads."""
    return InsertOnlyTable(
        location=location,
        columns="""
            partition_id bigint, msg_offset bigint, pos int, reason string, field_name string,
            payload binary, produced_at timestamp
        """,
        key=(*POSITION_COLUMNS, "pos"),
        time_column="produced_at",
    )


def unkeyed_trades_table(location: str) -> InsertOnlyTable:
    """Define the table of logged trades that could not be merged due to a missing symbol or timestamp."""
    return InsertOnlyTable(
        location=location,
        columns=f"{SCHEMAS['trade_log']}, reason string",
        key=("seq",),
        time_column="received_at",
    )
