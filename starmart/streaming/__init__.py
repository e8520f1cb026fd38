"""Structured Streaming ingest of arrival extracts as they land."""

from starmart.streaming.ingest import (
    stream_arrivals_ingest,
    stream_current_arrivals,
    stream_port_daily_counts,
)

__all__ = ["stream_arrivals_ingest", "stream_current_arrivals", "stream_port_daily_counts"]
