"""Queries of the inventory-driven (baseline) panel, its cleaning, model input and reports.

Each function reads the source tables from ``data_dir`` and returns one result DataFrame for
all active hotels in a single plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import PanelSettings
from staylens.operators import cleaning, demand, features, insights, inventory, panel, prices, quality, scope, validation
from staylens.session import work_path
from staylens.sources import read_sources
from staylens.sources.sinks import read_back, write_combined_and_per_hotel, write_table


class BaselineInputs:
    """Source tables, hotel scope and compset of one baseline run."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: PanelSettings = PanelSettings(),
                 requested: list[str] | None = None):
        self.spark = spark
        self.settings = settings
        self.src = read_sources(spark, data_dir)
        if requested is None:
            self.active = scope.active_ids(self.src.hotels)
        else:
            self.active = scope.hotel_scope(spark, self.src.hotels, requested)
        self.comp_map = scope.competitor_map(self.src.hotels, self.active)
        self.comp_tokens = scope.competitor_tokens(self.comp_map)

    def parts(self) -> panel.BaselineParts:
        return panel.BaselineParts(self.src, self.active, self.comp_tokens, self.settings)


def active_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels whose status marks them active; fails when there is none."""
    src = read_sources(spark, data_dir)
    return scope.require_rows(scope.active_hotels(src.hotels), "no active hotel")


def hotel_scope(spark: SparkSession, data_dir: str, requested: list[str] | None = None) -> DataFrame:
    """The hotels a run processes for a requested id list (default: all active hotels)."""
    return scope.hotel_scope(spark, read_sources(spark, data_dir).hotels, requested)


def competitor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return BaselineInputs(spark, data_dir).comp_map


def competitor_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return BaselineInputs(spark, data_dir).comp_tokens


def latest_reservation_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.latest_versions(read_sources(spark, data_dir).reservations)


def demand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    return demand.demand_labels(b.src.reservations, b.active, b.settings)


def inventory_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    return inventory.inventory_occupancy(b.src.inventories, b.active)


def inventory_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    return inventory.inventory_capacity(b.src.inventories, b.active, b.settings)


def inventory_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    cap = inventory.inventory_capacity(b.src.inventories, b.active, b.settings)
    return inventory.inventory_scaffold(cap, b.settings.max_lead).drop("total_rooms")


def own_daily_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    return prices.own_daily_bar(b.src.rate_amounts, b.active, b.settings)


def competitor_daily_min(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    return prices.competitor_daily_min(b.src.ota_rates, b.comp_map, b.settings)


def own_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    return prices.own_price_asof(b.src.rate_amounts, b.active, b.settings)


def competitor_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    out = prices.competitor_price_asof(b.src.ota_rates, b.comp_tokens, b.settings)
    return out.select("hotel_id", "token", "stay_date", "decision_date", "lead_time", "comp_price_raw")


def demand_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels, capacity and own as-of price per inventoried stay and lead, written per hotel."""
    b = BaselineInputs(spark, data_dir)
    s = b.src
    df = panel.demand_price_panel(s.reservations, s.rate_amounts, s.inventories, b.active, b.settings)
    path = write_table(df, work_path(spark, "demand_price_panel"), partition_by=["hotel_id"])
    return read_back(spark, path, df)


def forward_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.forward_fill_prices(BaselineInputs(spark, data_dir).parts().cleaned)


def drop_sparse_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_sparse_competitors(BaselineInputs(spark, data_dir).parts().cleaned)


def winsorize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.winsorize_prices(BaselineInputs(spark, data_dir).parts().cleaned)


def approx_price_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_clip_bounds(BaselineInputs(spark, data_dir).parts().cleaned)


def select_own_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return BaselineInputs(spark, data_dir).parts().own_choice


def baseline_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel, written partitioned by hotel and read back."""
    df = BaselineInputs(spark, data_dir).parts().baseline_panel()
    return read_back(spark, write_table(df, work_path(spark, "baseline_panel"), partition_by=["hotel_id"]), df)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written for all hotels and per hotel, and read back."""
    paths = write_combined_and_per_hotel(df, work_path(df.sparkSession, "model_tables"), name)
    return read_back(df.sparkSession, paths["all_hotels"], df)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(features.model_input(baseline_panel(spark, data_dir), PanelSettings().max_lead), "model_input")


def model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(features.model_ready(model_input(spark, data_dir)), "model_ready")


def price_position_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.price_position(baseline_panel(spark, data_dir))


def booking_pace_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    return features.booking_pace(b.parts().demand_rows, b.settings.max_lead)


def cancellation_share_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of gross rooms later cancelled or no-show, per hotel and lead time."""
    labels = demand_labels(spark, data_dir)
    agg = labels.groupBy("hotel_id", "lead_time").agg(
        F.sum("gross_rooms_pickup").alias("gross_rooms"), F.sum("net_rooms_pickup").alias("net_rooms"))
    return agg.withColumn("cancel_share", F.when(F.col("gross_rooms") != 0,
                                                 1.0 - F.col("net_rooms") / F.col("gross_rooms")))


def hotel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    p = b.parts()
    bp = p.baseline_panel()
    return quality.hotel_quality(bp, features.model_input(bp, b.settings.max_lead), p.own_choice)


def lead_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lead_time_quality(model_input(spark, data_dir))


def compset_row_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    mi = features.model_input(b.parts().baseline_panel(), b.settings.max_lead)
    return quality.compset_row_coverage(mi, b.comp_map)


def compset_competitor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    mi = features.model_input(b.parts().baseline_panel(), b.settings.max_lead)
    return quality.compset_competitor_coverage(mi, b.comp_tokens)


def compset_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.compset_reason_summary(compset_competitor_coverage(spark, data_dir))


def portfolio_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    p = b.parts()
    bp = p.baseline_panel()
    mi = features.model_input(bp, b.settings.max_lead)
    return quality.portfolio_quality(quality.hotel_quality(bp, mi, p.own_choice), mi, b.settings)


def sample_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sample_per_hotel(model_input(spark, data_dir))


def competitor_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide as-of competitor prices per hotel, stay and lead.

    Columns come in pairs by the competitor's place in the hotel's compset: its token and its price. There
    are as many pairs as the largest compset has tokens, however many hotels and competitors there are.
    """
    b = BaselineInputs(spark, data_dir)
    asof = prices.competitor_price_asof(b.src.ota_rates, b.comp_tokens, b.settings)
    compsets = b.comp_tokens.groupBy("hotel_id").agg(F.array_sort(F.collect_set("token")).alias("tokens"))
    width = compsets.agg(F.max(F.size("tokens"))).first()[0] or 0
    row = ["hotel_id", "stay_date", "decision_date", "lead_time"]
    wide = asof.groupBy(*row).agg(F.map_from_entries(F.collect_list(F.struct("token", "comp_price_raw"))).alias("prices")).join(compsets, "hotel_id")
    pairs = [(F.get("tokens", F.lit(i)).alias(f"competitor_{i + 1}"), F.get("prices_by_place", F.lit(i)).alias(f"comp_price_{i + 1}")) for i in range(width)]
    return wide.withColumn("prices_by_place", F.transform("tokens", lambda t: F.col("prices")[t])).select(*row, *[c for pair in pairs for c in pair])


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile booking lead per active hotel over current
    reservation-nights (cancellations included), from mergeable quantile sketches."""
    b = BaselineInputs(spark, data_dir)
    s = b.settings
    r = demand.latest_versions(b.src.reservations.join(b.active, "hotel_id", "left_semi"))
    r = r.filter(F.col("booked_at").isNotNull() & F.col("stay_date").between(F.lit(s.stay_start), F.lit(s.stay_end)))
    lead = F.datediff("stay_date", F.to_date("booked_at"))
    agg = r.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("nights"),
                                    F.percentile_approx(lead, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("hotel_id", "nights", *[F.col("_q")[i].cast("int").alias(n)
                                              for i, n in enumerate(["lead_p50", "lead_p90", "lead_p99"])])


def approx_distinct_reservations(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct bookings per hotel and stay month (HyperLogLog++, relative error rsd)."""
    r = read_sources(spark, data_dir).reservations
    return r.groupBy("hotel_id", F.trunc("stay_date", "month").alias("stay_month")).agg(
        F.approx_count_distinct("reservation_id", rsd).alias("reservations_approx"))


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts per table and reason. All rows are written with their reason, so failing ones are in
    quarantine, and ``validation.valid_sources`` gives the others to the jobs."""
    return validation.write_checked(read_sources(spark, data_dir), work_path(spark, "validated"))


def overbooking_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.overbooking_nights(inventory_occupancy(spark, data_dir), demand_labels(spark, data_dir))


def pickup_by_booking_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.pickup_by_booking_weekday(demand_price_panel(spark, data_dir))


def rate_parity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = drop_sparse_competitors(spark, data_dir).where(~F.col("dropped"))
    return insights.rate_parity_gaps(own_price_asof(spark, data_dir), competitor_price_asof(spark, data_dir), kept)


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.revenue_report(inventory_capacity(spark, data_dir), read_sources(spark, data_dir).reservations)


def occupancy_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    return insights.occupancy_asof(b.parts().scaffold, b.src.reservations, b.settings)


def compset_gap_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BaselineInputs(spark, data_dir)
    daily = prices.competitor_daily_min(b.src.ota_rates, b.comp_map, b.settings)
    return insights.compset_gap_diagnosis(b.comp_tokens, b.parts().cleaned_competitors, b.src.ota_rates, daily)


def resumable_panel_write(spark: SparkSession, data_dir: str, run_id: str = "baseline-panel",
                          first_call_batches: int = 3) -> DataFrame:
    """Write the baseline panel per hotel in batches, as a run that stops after
    ``first_call_batches`` batches and is then resumed, and read the stored panel back."""
    from staylens.sources.resumable import PerHotelTable

    panel_df = baseline_panel(spark, data_dir)
    staged = write_table(panel_df, work_path(spark, "panel_staged"))
    panel = read_back(spark, staged, panel_df)
    table = PerHotelTable(spark, work_path(spark, "panel_store"), panel.schema)
    scope = BaselineInputs(spark, data_dir).active
    table.write(panel, run_id, max_batches=first_call_batches, scope=scope)
    table.write(panel, run_id, scope=scope)
    return table.read()
