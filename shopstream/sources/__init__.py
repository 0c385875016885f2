"""Readers of the raw shop tables and topics, and the sinks the jobs write to."""

from shopstream.sources.tables import read_app_logs, read_change_entries, read_provinces, read_table

__all__ = ["read_app_logs", "read_change_entries", "read_provinces", "read_table"]
