"""The inventory-driven demand panel per hotel, stay date and lead time."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import PanelSettings
from staylens.session import materialize
from staylens.operators import cleaning, demand, inventory, prices
from staylens.sources.tables import Sources

LABELS = ["gross_bookings", "gross_rooms_pickup", "net_bookings", "net_rooms_pickup"]
KEY = ["hotel_id", "stay_date", "decision_date", "lead_time"]


def attach_labels(scaffold: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join demand labels onto the scaffold; absent labels are 0, labels off it drop."""
    out = scaffold.join(labels.select(*KEY, *LABELS), KEY, "left")
    for c in LABELS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("long")))
    return out


def demand_price_panel(reservations: DataFrame, rate_amounts: DataFrame, inventories: DataFrame,
                       active: DataFrame, settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Labels, capacity and the own as-of price (unfilled) on the inventory scaffold."""
    capacity = inventory.inventory_capacity(inventories, active, settings)
    scaffold = inventory.inventory_scaffold(capacity, settings.max_lead)
    labels = demand.demand_labels(reservations, active, settings)
    own = prices.own_price_asof(rate_amounts, active, settings)
    panel = attach_labels(scaffold, labels)
    panel = panel.join(own.select(*KEY, "own_price"), KEY, "left")
    return panel.select(*KEY, "total_rooms", *LABELS, "own_price")


def assemble_baseline_panel(panel: DataFrame, cleaned: DataFrame, own_choice: DataFrame) -> DataFrame:
    """Cleaned prices back onto the demand panel, competitors as a token -> price map."""
    kept = cleaned.filter(~F.col("dropped"))
    is_own = F.col("series") == cleaning.OWN_SERIES
    per_row = kept.groupBy("hotel_id", "stay_date", "lead_time").agg(
        F.max(F.when(is_own, F.col("price"))).alias("own_price_selected"),
        F.array_sort(F.collect_list(F.when(~is_own, F.struct(F.col("series").alias("k"), F.col("price").alias("v"))))).alias("_e"),
    )
    per_row = per_row.select("hotel_id", "stay_date", "lead_time", "own_price_selected",
                             F.map_from_entries("_e").cast("map<string,double>").alias("comp_price_raw"))
    out = panel.join(per_row, ["hotel_id", "stay_date", "lead_time"], "left")
    out = out.join(own_choice, "hotel_id", "left")
    out = out.withColumn("comp_price_raw", F.coalesce(F.col("comp_price_raw"), F.create_map().cast("map<string,double>")))
    out = out.withColumn("comp_count_available",
                         F.size(F.filter(F.map_values("comp_price_raw"), lambda x: x.isNotNull())).cast("int"))
    return out.select(*KEY, "total_rooms", *LABELS, "own_price_selected", "own_price_selected_type",
                      "own_price_selection_reason", "comp_price_raw", "comp_count_available")


class BaselineParts:
    """The intermediate tables of one baseline panel build.

    Each is built on first use. Those that several outputs read (scaffold, own as-of prices, cleaned
    series) are stored once below the checkpoint folder.
    """

    def __init__(self, src: Sources, active: DataFrame, comp_tokens: DataFrame, settings: PanelSettings = PanelSettings()):
        # The hotel-level tables (one row per property or compset edge) are cheap to recompute.
        self.src, self.active, self.comp_tokens, self.settings = src, active, comp_tokens, settings

    @cached_property
    def scaffold(self) -> DataFrame:
        capacity = inventory.inventory_capacity(self.src.inventories, self.active, self.settings)
        return materialize(inventory.inventory_scaffold(capacity, self.settings.max_lead), "scaffold")

    @cached_property
    def own_asof(self) -> DataFrame:
        return materialize(prices.own_price_asof(self.src.rate_amounts, self.active, self.settings), "own_asof")

    @cached_property
    def comp_asof(self) -> DataFrame:
        return prices.competitor_price_asof(self.src.ota_rates, self.comp_tokens, self.settings)

    @cached_property
    def demand_rows(self) -> DataFrame:
        """Labels and capacity on the scaffold, without prices."""
        return attach_labels(self.scaffold, demand.demand_labels(self.src.reservations, self.active, self.settings))

    @cached_property
    def cleaned(self) -> DataFrame:
        return materialize(cleaning.clean_series(
            self.scaffold, self.own_asof, self.comp_asof, self.comp_tokens, self.settings), "cleaned_series")

    @cached_property
    def cleaned_competitors(self) -> DataFrame:
        return cleaning.clean_series(self.scaffold, None, self.comp_asof, self.comp_tokens, self.settings)

    @cached_property
    def own_choice(self) -> DataFrame:
        """The own-price variant of each hotel; only the own series is cleaned for it."""
        return cleaning.select_own_price(cleaning.clean_series(self.scaffold, self.own_asof, None, self.comp_tokens, self.settings))

    def baseline_panel(self) -> DataFrame:
        return assemble_baseline_panel(self.demand_rows, self.cleaned, cleaning.select_own_price(self.cleaned))
