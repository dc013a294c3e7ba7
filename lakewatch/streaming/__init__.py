"""Structured Streaming forms of the load-stamp aggregate and the daily audited calls."""

from lakewatch.streaming.audit_usage import read_daily_usage, start_daily_usage_stream
from lakewatch.streaming.last_sync import read_stream_result, start_last_sync_stream

__all__ = ["read_daily_usage", "read_stream_result", "start_daily_usage_stream",
           "start_last_sync_stream"]
