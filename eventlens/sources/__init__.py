"""Readers that turn raw lines into typed records, keeping the lines they reject."""

from eventlens.sources.tables import read_table

__all__ = ["read_table"]
