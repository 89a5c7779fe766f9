"""Queries and whole jobs of the library, each a function of (spark, data_dir).

``data_dir`` is a folder holding the five source tables as ``<name>.parquet``.
"""
