"""Readers and writers: parquet tables, the raw export text, and lossless CSV."""
from winscore.sources.export_files import read_export_files
from winscore.sources.tables import read_table

__all__ = ["read_export_files", "read_table"]
