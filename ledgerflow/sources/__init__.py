"""Readers for the feed, the warehouse history and the label table, batch and streaming."""

from ledgerflow.sources.bus import messages_from_bus, publish, read_published, records_for_bus, topic_dir
from ledgerflow.sources.tables import (
    read_history,
    read_labels,
    read_messages,
    read_transactions,
    stream_messages,
    table_path,
)

__all__ = [
    "messages_from_bus",
    "publish",
    "records_for_bus",
    "read_history",
    "read_labels",
    "read_messages",
    "read_published",
    "read_transactions",
    "stream_messages",
    "table_path",
    "topic_dir",
]
