"""Scans and sinks: table readers by name, CSV scans, document collections."""

from lectern.sources.tables import TalkTables, read_text_table, require_columns
from lectern.sources.documents import read_documents, write_documents

__all__ = ["TalkTables", "read_text_table", "require_columns", "read_documents", "write_documents"]
