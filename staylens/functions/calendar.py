"""Calendar and lead-time encodings of a stay date."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods of the cyclical encodings: ISO week of year, month, day of week.
WEEK_PERIOD = 53
MONTH_PERIOD = 12
DOW_PERIOD = 7


def day_of_week(stay: Column) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(stay)


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """sin and cos of 2*pi*value/period."""
    angle = F.lit(2.0 * math.pi) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_columns(stay: Column) -> dict[str, Column]:
    """Day of week, month and the six cyclical terms of a stay date."""
    dow = day_of_week(stay)
    month = F.month(stay)
    week = F.weekofyear(stay)
    sin_woy, cos_woy = cyclical(week, WEEK_PERIOD)
    sin_month, cos_month = cyclical(month, MONTH_PERIOD)
    sin_dow, cos_dow = cyclical(dow, DOW_PERIOD)
    return {
        "stay_dow": dow.cast("int"),
        "stay_month": month.cast("int"),
        "sin_woy": sin_woy,
        "cos_woy": cos_woy,
        "sin_month": sin_month,
        "cos_month": cos_month,
        "sin_dow": sin_dow,
        "cos_dow": cos_dow,
    }


def lead_columns(lead: Column, max_lead: int = 7) -> dict[str, Column]:
    """``dba`` (NULL as 0), ``dba_norm_7`` and dummies ``dba_1..dba_<max_lead>`` (lead 0 is the
    reference level)."""
    dba = F.coalesce(lead.cast("int"), F.lit(0))
    out = {"dba": dba, "dba_norm_7": dba.cast("double") / F.lit(float(max_lead))}
    for k in range(1, max_lead + 1):
        out[f"dba_{k}"] = (dba == k).cast("int")
    return out
