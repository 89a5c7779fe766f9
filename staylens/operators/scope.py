"""Which hotels a run works on, and their competitor sets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.settings import competitor_entries
from staylens.functions.text import sanitize_token


def active_hotel_rows(hotels: DataFrame) -> DataFrame:
    """Hotels whose status, lower-cased but not trimmed, is ``active``; NULL status is inactive."""
    return hotels.filter(F.lower(F.col("status")) == "active")


def active_hotels(hotels: DataFrame) -> DataFrame:
    """Ids (``global_id``) of the active hotels."""
    return active_hotel_rows(hotels).select("global_id")


def active_ids(hotels: DataFrame) -> DataFrame:
    """Active hotel ids under the fact tables' key name ``hotel_id``, for semi joins."""
    return active_hotel_rows(hotels).select(F.col("global_id").alias("hotel_id"))


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Fail with ``message`` when ``df`` has no row; return it otherwise."""
    if df.isEmpty():
        raise ValueError(message)
    return df


def hotel_scope(spark: SparkSession, hotels: DataFrame, requested: Iterable[str] | None = None) -> DataFrame:
    """Requested ids that exactly match an active hotel; all active hotels when none match."""
    active = active_ids(hotels)
    wanted = sorted({str(x) for x in (requested or [])})
    if wanted:
        req = spark.createDataFrame([(x,) for x in wanted], "hotel_id string")
        matched = active.join(req, "hotel_id", "left_semi").distinct()
        if not matched.isEmpty():
            return matched
    return active.distinct()


def competitor_map(hotels: DataFrame, scope: DataFrame | None = None) -> DataFrame:
    """Compset edges ``(hotel_id, competitor_id)`` parsed from each active hotel's settings."""
    rows = active_hotel_rows(hotels).select(F.col("global_id").alias("hotel_id"), "hotel_settings")
    if scope is not None:
        rows = rows.join(scope, "hotel_id", "left_semi")
    edges = rows.select("hotel_id", F.explode(competitor_entries(F.col("hotel_settings"))).alias("competitor_id"))
    return edges.distinct()


def competitor_tokens(comp_map: DataFrame) -> DataFrame:
    """Compset edges with the column-safe token of each competitor id."""
    return comp_map.withColumn("token", sanitize_token(F.col("competitor_id")))
