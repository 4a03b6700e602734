"""Readers: warehouse tables, landed CSV lines, staged CSV, JSON payloads, JDBC."""

from clickledger.sources.tables import SCHEMAS, read_table, stream_table

__all__ = ["SCHEMAS", "read_table", "stream_table"]
