"""Readers for the feeds: archived tables, file streams and live-source options."""

from streamkeep.sources.streams import (
    file_stream,
    kafka_stream_options,
    line_stream,
    log_stream,
    socket_stream,
)
from streamkeep.sources.tables import FEED_SCHEMAS, read_feed, table_path

__all__ = [
    "FEED_SCHEMAS",
    "file_stream",
    "kafka_stream_options",
    "line_stream",
    "log_stream",
    "read_feed",
    "socket_stream",
    "table_path",
]
