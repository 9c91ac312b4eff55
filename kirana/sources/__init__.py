"""Readers and writers: tables with explicit schemas, headed CSV files, JSON envelopes,
typed key-value exports, request outboxes and table replication."""

from kirana.sources.tables import Tables, missing_rows, read_table, stored_rows, write_once, write_table

__all__ = ["Tables", "missing_rows", "read_table", "stored_rows", "write_once", "write_table"]
