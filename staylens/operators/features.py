"""Model input: calendar and lead encodings, selected and log prices, competitor features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.calendar import calendar_columns, lead_columns
from staylens.functions.stats import array_median, map_non_null_values

MODEL_INPUT_COLUMNS = [
    "hotel_id", "stay_date", "decision_date", "lead_time", "dba", "dba_norm_7",
    "dba_1", "dba_2", "dba_3", "dba_4", "dba_5", "dba_6", "dba_7",
    "stay_dow", "stay_month", "sin_woy", "cos_woy", "sin_month", "cos_month", "sin_dow", "cos_dow",
    "total_rooms", "own_price_selected", "own_price_selected_type", "own_price_selection_reason",
    "own_price_selected_missing", "log_own_price_selected", "comp_count_available",
    "comp_price_raw", "log_comp_price_raw", "target_gross_rooms_pickup", "target_gross_bookings",
]


def log_price(p: Column) -> Column:
    """Natural log of a positive price; NULL otherwise."""
    return F.when(p > 0, F.log(p))


def model_input(baseline_panel: DataFrame, max_lead: int = 7) -> DataFrame:
    """One leakage-safe model row per panel row. Net labels are not carried over."""
    cols = {**lead_columns(F.col("lead_time"), max_lead), **calendar_columns(F.col("stay_date"))}
    out = baseline_panel.select("*", *[c.alias(n) for n, c in cols.items()])
    out = out.withColumn("own_price_selected_missing", F.col("own_price_selected").isNull().cast("int"))
    out = out.withColumn("log_own_price_selected", log_price(F.col("own_price_selected")))
    out = out.withColumn("log_comp_price_raw", F.transform_values("comp_price_raw", lambda k, v: log_price(v)))
    out = out.withColumn("target_gross_rooms_pickup", F.col("gross_rooms_pickup").cast("double"))
    out = out.withColumn("target_gross_bookings", F.col("gross_bookings").cast("double"))
    return out.select(*MODEL_INPUT_COLUMNS)


def model_ready(model_rows: DataFrame) -> DataFrame:
    """Rows with an own price, a valid target and at least one competitor price."""
    return model_rows.filter(
        F.col("own_price_selected").isNotNull()
        & F.col("target_gross_rooms_pickup").isNotNull() & (F.col("target_gross_rooms_pickup") >= 0)
        & (F.col("comp_count_available") > 0))


def price_position(baseline_panel: DataFrame) -> DataFrame:
    """Own selected price against the median competitor price at each panel row."""
    med = array_median(map_non_null_values(F.col("comp_price_raw")))
    out = baseline_panel.select("hotel_id", "stay_date", "lead_time", "own_price_selected", med.alias("comp_median_price"))
    own = F.col("own_price_selected")
    m = F.col("comp_median_price")
    return out.select(
        "hotel_id", "stay_date", "lead_time", "comp_median_price",
        F.when(own.isNotNull() & m.isNotNull() & (m != 0), own / m).alias("own_to_comp_ratio"),
        (own - m).alias("own_minus_comp"),
    )


def booking_pace(panel: DataFrame, max_lead: int = 7) -> DataFrame:
    """Rooms and bookings on the books since lead ``max_lead``, per stay and lead.

    A per-row aggregate over a fixed lead range: the panel holds at most ``max_lead + 1`` rows
    per stay, so a window partitioned by hotel and stay stays small.
    """
    w = Window.partitionBy("hotel_id", "stay_date").orderBy(F.col("lead_time").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return panel.select(
        "hotel_id", "stay_date", "lead_time",
        F.sum(F.when(F.col("lead_time") <= max_lead, F.col("gross_rooms_pickup"))).over(w).alias("rooms_since_dba7"),
        F.sum(F.when(F.col("lead_time") <= max_lead, F.col("gross_bookings"))).over(w).alias("bookings_since_dba7"),
    )
