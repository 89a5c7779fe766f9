"""Readers of the five source tables and of written model input."""

from staylens.sources.tables import Sources, read_sources, read_table, sources_from_frames

__all__ = ["Sources", "read_sources", "read_table", "sources_from_frames"]
