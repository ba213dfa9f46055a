"""Readers and writers: raw exports, CSV files, landing tables and JDBC stores."""

from .exports import DELIVERY_SEQ, conform_schema, read_export, table_path

__all__ = ["DELIVERY_SEQ", "conform_schema", "read_export", "table_path"]
