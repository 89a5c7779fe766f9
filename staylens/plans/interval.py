"""Queries of the interval feature panel: prices from quote validity intervals, no imputation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staylens.config import IntervalSettings
from staylens.operators import demand, horizon, inventory, prices, refresh, scope, text_tables
from staylens.session import work_path
from staylens.sources import read_sources
from staylens.sources.sinks import read_back, write_combined_and_per_hotel


class IntervalInputs:
    """Source tables, hotel scope and compset of one interval run."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: IntervalSettings = IntervalSettings(),
                 requested: list[str] | None = None):
        self.spark = spark
        self.settings = settings
        self.src = read_sources(spark, data_dir)
        if requested is None:
            self.active = scope.active_ids(self.src.hotels)
        else:
            self.active = scope.hotel_scope(spark, self.src.hotels, requested)
        self.comp_map = scope.competitor_map(self.src.hotels, self.active)

    def parts(self) -> horizon.IntervalParts:
        return horizon.IntervalParts(self.src, self.active, self.comp_map, self.settings)


def live_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    i = IntervalInputs(spark, data_dir)
    return demand.live_demand_daily(i.src.reservations, i.active, i.settings)


def demand_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.demand_scaffold(live_demand_daily(spark, data_dir))


def own_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    i = IntervalInputs(spark, data_dir)
    return prices.own_price_intervals(i.src.rate_amounts, i.active, i.settings)


def competitor_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    i = IntervalInputs(spark, data_dir)
    return prices.competitor_price_intervals(i.src.ota_rates, i.comp_map, i.settings)


def competitor_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return IntervalInputs(spark, data_dir).parts().comp_summary.drop("comp_rate")


def cumulative_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    c = IntervalInputs(spark, data_dir).parts().cumulative
    return c.select("hotel_id", "stay_date", "decision_date", "lead_time", "cumulative_bookings", "cumulative_rooms")


def interval_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long interval panel, written for all hotels and per hotel, read back."""
    df = IntervalInputs(spark, data_dir).parts().panel()
    paths = write_combined_and_per_hotel(df, work_path(spark, "interval"), "interval_panel")
    return read_back(spark, paths["all_hotels"], df)


def lead_time_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    i = IntervalInputs(spark, data_dir)
    return horizon.lead_time_pivot(i.parts().panel(), i.settings.max_lead).select(*horizon.PIVOT_COLUMNS)


def horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    i = IntervalInputs(spark, data_dir)
    wide = horizon.lead_time_pivot(i.parts().panel(), i.settings.max_lead, with_horizon=True)
    return horizon.horizon_features(wide, i.settings.max_lead)


def interval_hotel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    i = IntervalInputs(spark, data_dir)
    p = i.parts()
    long = p.panel()
    return horizon.interval_hotel_summary(long, horizon.lead_time_pivot(long, i.settings.max_lead), p.comp)


def interval_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon.interval_portfolio_summary(interval_hotel_summary(spark, data_dir))


def panel_refresh(spark: SparkSession, data_dir: str, last_run: datetime = datetime(2026, 1, 1), panel_dir: str | None = None) -> DataFrame:
    """Bring the panel stored in ``panel_dir`` up to date with the source rows written since ``last_run``,
    and return what changed. Where no panel is stored yet, it starts from the older rows."""
    i = IntervalInputs(spark, data_dir)
    stored = refresh.StoredPanel(spark, panel_dir or work_path(spark, "stored_panel"))
    if stored.runs.is_new():
        old = refresh.source_rows(i.src, last_run, new=False)
        stored.replace_all(horizon.IntervalParts(old, i.active, i.comp_map, i.settings).panel())
    return stored.refresh(i.src, i.active, i.comp_map, last_run, i.settings)


def interval_panel_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each hotel's interval panel as a headed text table with one price column per competitor, read back."""
    parts = IntervalInputs(spark, data_dir).parts()
    return text_tables.read_hotel_tables(spark, text_tables.write_hotel_tables(parts.panel(), parts.comp, output_dir or work_path(spark, "hotel_tables")))
