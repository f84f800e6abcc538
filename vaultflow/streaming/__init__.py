"""Structured Streaming jobs over arriving landing extracts."""

from vaultflow.streaming.feeds import (
    open_alert_store,
    read_feed_stream,
    run_extract_monitor,
    run_item_satellite_stream,
    run_order_status_stream,
    run_overdue_stream,
)

__all__ = [
    "open_alert_store",
    "read_feed_stream",
    "run_extract_monitor",
    "run_item_satellite_stream",
    "run_order_status_stream",
    "run_overdue_stream",
]
