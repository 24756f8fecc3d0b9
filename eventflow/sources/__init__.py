"""Readers for the inputs the jobs consume."""

from eventflow.sources.tables import read_table

__all__ = ["read_table"]
