"""Reservation versions and the demand labels derived from them."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.config import IntervalSettings, PanelSettings
from staylens.session import task_partitions

RESERVATION_KEY = ["hotel_id", "reservation_id", "stay_date"]
DEMAND_KEY = ["hotel_id", "stay_date", "decision_date"]
# Version order: a NULL update stamp is newest; ties fall to these columns, descending, NULLs last.
VERSION_ORDER = ["pms_updated_at", "booked_at", "number_of_rooms", "price", "canceled_at", "status_code"]
# Statuses that end a booking (exact, case-sensitive).
CANCEL_STATUSES = ["Canceled", "NoShow"]


def day_start(d: date) -> Column:
    """Midnight of ``d`` as a timestamp literal, so date bounds on timestamps reach the scan."""
    return F.lit(datetime.combine(d, time())).cast("timestamp_ntz")


def is_live(prefix: str = "") -> Column:
    """Not cancelled: no cancel stamp and a status other than the cancel statuses. NULL status
    is not live."""
    return F.col(f"{prefix}canceled_at").isNull() & ~F.col(f"{prefix}status_code").isin(*CANCEL_STATUSES)


def latest_versions(reservations: DataFrame) -> DataFrame:
    """The current version of each reservation-night.

    One aggregate over the key keeps the maximum of (stamp is NULL, stamp, tie-break columns):
    Spark orders NULL fields first, so ``max`` is 'descending, NULLs last' on every tie-break
    column. Spark sorts rows to aggregate such a struct. They are dealt by night first, so that each is
    sorted once, in small parts, and later counts per night need no further shuffle.
    """
    best = F.max(F.struct(F.col("pms_updated_at").isNull().alias("_stamp_null"), *VERSION_ORDER)).alias("v")
    return reservations.repartition(task_partitions(reservations), "hotel_id", "stay_date").groupBy(*RESERVATION_KEY).agg(best).select(
        "hotel_id", "reservation_id", "stay_date",
        F.col("v.booked_at").alias("booked_at"),
        F.col("v.number_of_rooms").alias("number_of_rooms"),
        F.col("v.price").alias("price"),
        F.col("v.canceled_at").alias("canceled_at"),
        F.col("v.status_code").alias("status_code"),
        F.col("v.pms_updated_at").alias("pms_updated_at"),
    )


def _rooms() -> Column:
    return F.coalesce(F.col("number_of_rooms"), F.lit(0)).cast("long")


def live_demand_daily(reservations: DataFrame, active: DataFrame, settings: IntervalSettings = IntervalSettings()) -> DataFrame:
    """Live bookings and rooms per hotel, stay date and booking date (lead >= 0)."""
    r = reservations.filter(F.col("booked_at").isNotNull() & (F.col("booked_at") >= day_start(settings.decision_start)))
    r = r.join(active, "hotel_id", "left_semi")
    live = latest_versions(r).filter(is_live())
    daily = live.groupBy("hotel_id", "stay_date", F.to_date("booked_at").alias("decision_date")).agg(
        F.count(F.lit(1)).alias("gross_bookings"),
        F.sum(_rooms()).alias("rooms_pickup"),
    )
    daily = daily.withColumn("lead_time", F.datediff("stay_date", "decision_date"))
    return daily.filter(F.col("lead_time") >= 0).select(
        "hotel_id", "stay_date", "decision_date", "lead_time", "gross_bookings", "rooms_pickup")


def label_input(reservations: DataFrame, active: DataFrame, settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Reservation rows that may carry a label: booked_at present, stay in the window, active hotel."""
    r = reservations.filter(
        F.col("booked_at").isNotNull() & F.col("stay_date").between(F.lit(settings.stay_start), F.lit(settings.stay_end)))
    return r.join(active, "hotel_id", "left_semi")


def labels_from_versions(versions: DataFrame, settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Gross and net labels from current versions: positive price, lead 0..max, grouped by day."""
    v = versions.filter(F.col("price") > 0)
    v = v.withColumn("decision_date", F.to_date("booked_at")).withColumn(
        "lead_time", F.datediff("stay_date", "decision_date"))
    v = v.filter(F.col("lead_time").between(0, settings.max_lead))
    live = is_live()
    return v.groupBy(*DEMAND_KEY, "lead_time").agg(
        F.count(F.lit(1)).alias("gross_bookings"),
        F.sum(_rooms()).alias("gross_rooms_pickup"),
        F.count_if(live).alias("net_bookings"),
        F.sum(F.when(live, _rooms()).otherwise(F.lit(0).cast("long"))).alias("net_rooms_pickup"),
    ).select(*DEMAND_KEY, "lead_time", "gross_bookings", "gross_rooms_pickup", "net_bookings", "net_rooms_pickup")


def demand_labels(reservations: DataFrame, active: DataFrame, settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Gross and net bookings and rooms per hotel, stay date and decision date, leads 0..max.

    Booking-date and stay filters run before deduplication, the price filter after it.
    """
    return labels_from_versions(latest_versions(label_input(reservations, active, settings)), settings)
