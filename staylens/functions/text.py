"""Column-safe tokens for competitor ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_token(col: Column, empty: str | None = "unknown") -> Column:
    """Each run of characters other than ASCII letters and digits becomes one ``_``; leading and
    trailing ``_`` go; the rest is lower-cased. An empty result becomes ``empty`` (kept empty when
    ``empty`` is None)."""
    underscored = F.regexp_replace(col, r"[^A-Za-z0-9]+", "_")
    trimmed = F.lower(F.regexp_replace(underscored, r"^_+|_+$", ""))
    if empty is None:
        return trimmed
    return F.when(trimmed == "", F.lit(empty)).otherwise(trimmed)
