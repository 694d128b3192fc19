"""Data sources: dataset directories, captured feed frames and topics."""
