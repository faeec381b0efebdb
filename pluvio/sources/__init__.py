"""Readers and writers: Parquet tables, CSV text and raw CSV upload lines."""

from pluvio.sources.tables import read_table

__all__ = ["read_table"]
