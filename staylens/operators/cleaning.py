"""Cleaning of the panel's price series: forward fill, sparse-competitor drop, percentile clip.

A series is the hotel's own price (``own``) or one competitor token of the hotel. All three
steps work per (hotel, series) and the data is shuffled once on that key: the fill window
(partitioned by hotel, series and lead), the drop counts and the clip percentiles all reuse the
same partitioning. Each group holds at most (stay dates x leads) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.config import PanelSettings
from staylens.session import task_partitions

# No competitor token can hold an asterisk, so a competitor called "own" stays a series of its own.
OWN_SERIES = "*own*"
SERIES_KEY = ["hotel_id", "series", "stay_date", "lead_time"]


def series_name() -> Column:
    """The series as results show it: ``own`` for the hotel's own price."""
    return F.when(F.col("series") == OWN_SERIES, F.lit("own")).otherwise(F.col("series")).alias("series")


def _own_series(scaffold: DataFrame, own_asof: DataFrame) -> list[DataFrame]:
    """The own series at every scaffold row, and its as-of prices."""
    return [scaffold.select("hotel_id", F.lit(OWN_SERIES).alias("series"), "stay_date", "lead_time"),
            own_asof.select("hotel_id", F.lit(OWN_SERIES).alias("series"), "stay_date", "lead_time", F.col("own_price").alias("price"))]


def _competitor_series(scaffold: DataFrame, comp_asof: DataFrame, comp_tokens: DataFrame) -> list[DataFrame]:
    """Each token of the compset at every scaffold row, and the tokens' as-of prices."""
    tokens = comp_tokens.select("hotel_id", F.col("token").alias("series")).distinct()
    return [scaffold.select("hotel_id", "stay_date", "lead_time").join(tokens, "hotel_id").select(*SERIES_KEY),
            comp_asof.select("hotel_id", F.col("token").alias("series"), "stay_date", "lead_time", F.col("comp_price_raw").alias("price"))]


def _on_grid(parts: list[DataFrame]) -> DataFrame:
    """The price, or none, of each grid row, dealt by series. ``parts`` are grids, without prices, and
    prices, at most one per key; an aggregate brings them together in the one shuffle that the windows need."""
    rows = reduce(DataFrame.unionByName, [
        p.withColumn("on_grid", F.lit("price" not in p.columns)).select(
            *SERIES_KEY, (F.col("price") if "price" in p.columns else F.lit(None).cast("double")).alias("price"), "on_grid") for p in parts])
    return rows.repartition(task_partitions(rows), "hotel_id", "series").groupBy(*SERIES_KEY).agg(
        F.max("price").alias("price"), F.max("on_grid").alias("on_grid")).where("on_grid").drop("on_grid")


def clean_series(scaffold: DataFrame, own_asof: DataFrame | None, comp_asof: DataFrame | None, comp_tokens: DataFrame,
                 settings: PanelSettings = PanelSettings()) -> DataFrame:
    """All cleaning columns per (hotel_id, series, stay_date, lead_time).

    ``price_filled`` (forward fill from the previous stay at the same lead), ``panel_rows``,
    ``missing_rows``, ``missing_pct`` and ``dropped`` (competitor series only), the clip bounds
    and the clipped ``price``. Series of prices given as None are left out.
    """
    parts = [] if own_asof is None else _own_series(scaffold, own_asof)
    if comp_asof is not None:
        parts += _competitor_series(scaffold, comp_asof, comp_tokens)
    dense = _on_grid(parts)

    fill_w = Window.partitionBy("hotel_id", "series", "lead_time").orderBy("stay_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    series_w = Window.partitionBy("hotel_id", "series")
    filled = dense.withColumn("price_filled", F.last("price", ignorenulls=True).over(fill_w))

    bounds = F.percentile(F.col("price_filled"), F.array(F.lit(settings.clip_lower), F.lit(settings.clip_upper))).over(series_w)
    out = (filled
           .withColumn("panel_rows", F.count(F.lit(1)).over(series_w))
           .withColumn("missing_rows", F.count_if(F.col("price_filled").isNull()).over(series_w))
           .withColumn("_bounds", bounds))
    out = out.withColumn("missing_pct", F.col("missing_rows") * 100.0 / F.col("panel_rows"))
    out = out.withColumn("dropped", (F.col("series") != OWN_SERIES) & (F.col("missing_pct") > settings.sparse_missing_pct))
    lo = F.col("_bounds")[0]
    hi = F.col("_bounds")[1]
    clipped = F.when(F.col("price_filled").isNull() | lo.isNull(), F.col("price_filled")).otherwise(
        F.least(F.greatest(F.col("price_filled"), lo), hi))
    return out.select("hotel_id", "series", "stay_date", "lead_time", "price_filled", "panel_rows",
                      "missing_rows", "missing_pct", "dropped", clipped.alias("price"),
                      lo.alias("lower_bound"), hi.alias("upper_bound"))


def forward_fill_prices(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("hotel_id", series_name(), "stay_date", "lead_time", "price_filled")


def drop_sparse_competitors(cleaned: DataFrame) -> DataFrame:
    """One row per (hotel, competitor token) with its missing share after filling."""
    comp = cleaned.filter(F.col("series") != OWN_SERIES)
    return comp.groupBy("hotel_id", F.col("series").alias("token")).agg(
        F.first("panel_rows").alias("panel_rows"),
        F.first("missing_rows").alias("missing_rows"),
        F.first("missing_pct").alias("missing_pct"),
        F.first("dropped").alias("dropped"),
    )


def winsorize_prices(cleaned: DataFrame) -> DataFrame:
    """Rows of the own series and of kept competitor series with their clipped price and bounds."""
    return cleaned.filter(~F.col("dropped")).select(
        "hotel_id", series_name(), "stay_date", "lead_time", "price", "lower_bound", "upper_bound")


def select_own_price(cleaned: DataFrame) -> DataFrame:
    """Which own-price variant each hotel uses: the best available rate when it has any value."""
    own = cleaned.filter(F.col("series") == OWN_SERIES)
    has_bar = F.max(F.col("price").isNotNull())
    agg = own.groupBy("hotel_id").agg(has_bar.alias("_has"))
    return agg.select(
        "hotel_id",
        F.when(F.col("_has"), "bar").otherwise("avg").alias("own_price_selected_type"),
        F.when(F.col("_has"), "bar_min_roomtype_intraday_avg").otherwise("tie_break_smoother_avg").alias(
            "own_price_selection_reason"),
    )


def approx_clip_bounds(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st and 99th percentile bounds per kept series, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges partial summaries, so
    its memory does not grow with the series length; the rank error is about n / accuracy.
    """
    kept = cleaned.filter(~F.col("dropped") & F.col("price_filled").isNotNull())
    agg = kept.groupBy("hotel_id", "series").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("price_filled", [0.01, 0.99], accuracy).alias("_b"))
    return agg.select("hotel_id", series_name(), "values", F.col("_b")[0].alias("lower_bound"),
                      F.col("_b")[1].alias("upper_bound"))
