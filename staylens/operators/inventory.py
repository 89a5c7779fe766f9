"""Room inventory per stay date, and the lead-time scaffolds of the panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import PanelSettings


def sellable_inventory(inventories: DataFrame, active: DataFrame) -> DataFrame:
    """Active hotels' inventory rows of room types in use with a positive quantity."""
    inv = inventories.filter((F.col("is_active") == F.lit(True)) & (F.col("total_qty") > 0))
    return inv.join(active, "hotel_id", "left_semi")


def inventory_occupancy(inventories: DataFrame, active: DataFrame) -> DataFrame:
    """Rooms, rooms sold, availability and occupancy per hotel and stay date (all stays)."""
    agg = sellable_inventory(inventories, active).groupBy("hotel_id", "stay_date").agg(
        F.sum("total_qty").alias("total_rooms"),
        F.sum("definitive_sold").alias("rooms_sold"),
        F.sum("definitive_availability").alias("rooms_available"),
    )
    return agg.withColumn("occupancy", F.try_divide(F.col("rooms_sold").cast("double"), F.col("total_rooms").cast("double")))


def inventory_capacity(inventories: DataFrame, active: DataFrame, settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Sellable rooms per hotel and stay date inside the stay window."""
    inv = sellable_inventory(inventories, active).filter(
        F.col("stay_date").between(F.lit(settings.stay_start), F.lit(settings.stay_end)))
    return inv.groupBy("hotel_id", "stay_date").agg(F.sum("total_qty").alias("total_rooms"))


def lead_scaffold(stays: DataFrame, max_lead: int = 7) -> DataFrame:
    """Every row of ``stays`` crossed with leads 0..max_lead; decision = stay minus lead.

    The expansion is a generator inside the same stage, so it costs no shuffle.
    """
    out = stays.withColumn("lead_time", F.explode(F.sequence(F.lit(0), F.lit(max_lead))))
    out = out.withColumn("decision_date", F.date_sub(F.col("stay_date"), F.col("lead_time")))
    rest = [c for c in stays.columns if c not in ("hotel_id", "stay_date")]
    return out.select("hotel_id", "stay_date", "decision_date", "lead_time", *rest)


def inventory_scaffold(capacity: DataFrame, max_lead: int = 7) -> DataFrame:
    """One row per inventoried stay date and lead, carrying ``total_rooms``."""
    return lead_scaffold(capacity.select("hotel_id", "stay_date", "total_rooms"), max_lead)


def demand_scaffold(live_daily: DataFrame, max_lead: int = 7) -> DataFrame:
    """One row per stay date with live demand (any lead) and lead 0..max_lead."""
    return lead_scaffold(live_daily.select("hotel_id", "stay_date").distinct(), max_lead)
