"""Own and competitor prices per stay and decision date.

Two ways to know a price on a decision date:

* as-of: the latest daily best rate observed on or before the decision date (baseline panel);
* interval: quotes cover the days of their validity interval (interval panel).

Both are expressed as bounded expansions (at most ``max_lead + 1`` decision dates per quote or
observation) followed by equi-keyed aggregation, so neither needs a range or as-of join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.config import IntervalSettings, PanelSettings
from staylens.operators.demand import day_start


def _valid_quote() -> Column:
    return (F.col("stay_date").isNotNull() & F.col("created_at").isNotNull()
            & F.col("price").isNotNull() & (F.col("price") > 0))


def _daily_min(quotes: DataFrame, key: str, settings: PanelSettings, out: str) -> DataFrame:
    q = quotes.filter(
        _valid_quote()
        & F.col("stay_date").between(F.lit(settings.stay_start), F.lit(settings.stay_end))
        & (F.col("created_at") >= day_start(settings.price_created_from)))
    return q.groupBy(F.col("hotel_id").alias(key), "stay_date", F.to_date("created_at").alias("observed_date")).agg(
        F.min("price").alias(out))


def own_daily_bar(rate_amounts: DataFrame, active: DataFrame, settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Lowest own rate per hotel, stay date and creation day, over all room types."""
    return _daily_min(rate_amounts.join(active, "hotel_id", "left_semi"), "hotel_id", settings, "bar_price")


def competitor_ids(comp_map: DataFrame) -> DataFrame:
    """Distinct competitor ids of the compsets, named like the quote tables' key."""
    return comp_map.select(F.col("competitor_id").alias("hotel_id")).distinct()


def competitor_daily_min(ota_rates: DataFrame, comp_map: DataFrame, settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Lowest quoted rate per competitor, stay date and observation day.

    Computed once per competitor, however many hotels list it.
    """
    quotes = ota_rates.join(competitor_ids(comp_map), "hotel_id", "left_semi")
    return _daily_min(quotes, "competitor_id", settings, "min_price")


def asof_by_lead(daily: DataFrame, keys: list[str], value: str, out: str, max_lead: int = 7) -> DataFrame:
    """As-of lookup of ``value`` on decision dates stay-max_lead .. stay.

    Each observation is valid from its day to the day before the next observation of the same
    key and stay. Clamped to the horizon it covers at most ``max_lead + 1`` decision dates, and
    the covered dates of one key and stay never overlap, so no aggregation is needed after the
    expansion.
    """
    w = Window.partitionBy(*keys, "stay_date").orderBy("observed_date")
    nxt = F.lead("observed_date").over(w)
    d = daily.select(*keys, "stay_date", "observed_date", value).withColumn("_next", nxt)
    lo = F.greatest(F.col("observed_date"), F.date_sub(F.col("stay_date"), max_lead))
    hi = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), F.col("stay_date")), F.col("stay_date"))
    d = d.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_lo") <= F.col("_hi"))
    d = d.withColumn("decision_date", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
    return d.select(*keys, "stay_date", "decision_date",
                    F.datediff("stay_date", "decision_date").alias("lead_time"),
                    F.col(value).alias(out))


def own_price_asof(rate_amounts: DataFrame, active: DataFrame, settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Own best rate known on each decision date 0..max_lead days before each stay."""
    bar = own_daily_bar(rate_amounts, active, settings)
    return asof_by_lead(bar, ["hotel_id"], "bar_price", "own_price", settings.max_lead)


def competitor_asof(ota_rates: DataFrame, comp_map: DataFrame, settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Each competitor's price known on each decision date (per competitor, not per hotel)."""
    daily = competitor_daily_min(ota_rates, comp_map, settings)
    return asof_by_lead(daily, ["competitor_id"], "min_price", "price", settings.max_lead)


def competitor_price_asof(ota_rates: DataFrame, comp_tokens: DataFrame, settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Each hotel's competitor prices per token, stay and lead.

    Ids of one hotel sharing a token merge: the price of the smallest id that has one.
    """
    per_comp = competitor_asof(ota_rates, comp_tokens, settings)
    joined = per_comp.join(comp_tokens.select("hotel_id", "competitor_id", "token"), "competitor_id")
    return joined.groupBy("hotel_id", "token", "stay_date", "decision_date", "lead_time").agg(
        F.min_by("price", "competitor_id").alias("comp_price_raw"))


def _interval_days(quotes: DataFrame, price_start, max_lead: int) -> DataFrame:
    """Expand each valid quote to the decision dates its validity interval covers within the
    horizon: from max(created day, stay - max_lead) to min(updated day or stay, stay)."""
    q = quotes.filter(_valid_quote() & (F.col("created_at") >= day_start(price_start)))
    lo = F.greatest(F.to_date("created_at"), F.date_sub(F.col("stay_date"), max_lead))
    hi = F.least(F.coalesce(F.to_date("updated_at"), F.col("stay_date")), F.col("stay_date"))
    q = q.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_lo") <= F.col("_hi"))
    return q.withColumn("decision_date", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))


def own_price_intervals(rate_amounts: DataFrame, active: DataFrame, settings: IntervalSettings = IntervalSettings()) -> DataFrame:
    """Minimum own price over quotes valid on each decision date 0..max_lead before the stay."""
    days = _interval_days(rate_amounts.join(active, "hotel_id", "left_semi"), settings.price_start, settings.max_lead)
    out = days.groupBy("hotel_id", "stay_date", "decision_date").agg(F.min("price").alias("own_price"))
    return out.select("hotel_id", "stay_date", "decision_date",
                      F.datediff("stay_date", "decision_date").alias("lead_time"), "own_price")


def competitor_interval_prices(ota_rates: DataFrame, comp_map: DataFrame, settings: IntervalSettings = IntervalSettings()) -> DataFrame:
    """Mean competitor price per competitor, stay and decision date (repeated quotes all count)."""
    quotes = ota_rates.join(competitor_ids(comp_map), "hotel_id", "left_semi")
    days = _interval_days(quotes, settings.price_start, settings.max_lead)
    return days.groupBy(F.col("hotel_id").alias("competitor_id"), "stay_date", "decision_date").agg(
        F.avg("price").alias("comp_price"))


def competitor_price_intervals(ota_rates: DataFrame, comp_map: DataFrame, settings: IntervalSettings = IntervalSettings()) -> DataFrame:
    """Interval competitor prices attached to every hotel listing the competitor."""
    per_comp = competitor_interval_prices(ota_rates, comp_map, settings)
    out = per_comp.join(comp_map.select("hotel_id", "competitor_id"), "competitor_id")
    return out.select("hotel_id", "competitor_id", "stay_date", "decision_date",
                      F.datediff("stay_date", "decision_date").alias("lead_time"), "comp_price")
