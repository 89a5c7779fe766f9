"""Demand forecasts that only know the past: models fitted up to an origin date, scored on what follows.

A row is one hotel, stay and decision date with the own price and the median competitor price known
then. For an origin, all rows decided before it train and later ones of the origin's month test. Only
the GLM fits run in Python, one group for each hotel with its rows once, however many origins there are.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import glm_fit
from staylens.functions.calendar import calendar_columns
from staylens.operators.cleaning import OWN_SERIES
from staylens.operators.evaluation import BASELINE_MODEL, metric_aggregates
from staylens.operators.glm import MODELS
from staylens.session import ship_package, task_partitions

PENALTY = 1e-4
MAX_LEAD = 7
FIT = ["hotel_id", "origin"]


def priced_rows(demand_rows: DataFrame, series: DataFrame) -> DataFrame:
    """``demand_rows`` with p_own and p_comp, the filled own price and the median of the filled competitor
    prices. Rows that lack either price have a null there."""
    is_own = F.col("series") == OWN_SERIES
    prices = series.groupBy("hotel_id", "stay_date", "lead_time").agg(
        F.max(F.when(is_own, F.col("price_filled"))).alias("p_own"), F.median(F.when(~is_own, F.col("price_filled"))).alias("p_comp"))
    return demand_rows.select("hotel_id", "stay_date", "decision_date", "lead_time", "total_rooms", F.col("gross_rooms_pickup").cast("double").alias("y")).join(
        prices, ["hotel_id", "stay_date", "lead_time"], "left")


def design(own: Column, comp: Column, lead: Column, stay: Column) -> Column:
    """The regressors of the demand GLM: intercept, log prices, lead dummies and the weekday's place."""
    day = calendar_columns(stay)
    dummies = [(lead == k).cast("double") for k in range(1, MAX_LEAD + 1)]
    return F.array(F.lit(1.0), F.log(own), F.log(comp), *dummies, day["sin_dow"], day["cos_dow"])


def expected_rooms(x: Column, beta: Column) -> Column:
    return F.exp(F.aggregate(F.zip_with(x, beta, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v))


def fit_by_origin(rows: DataFrame, origins: list[date], least_rows: int) -> DataFrame:
    """hotel_id, origin, train_rows and beta of every origin before which a hotel has ``least_rows`` rows.

    A fit that fails has a null beta and leaves the others in place.
    """
    ship_package(rows.sparkSession)

    def fit(hotel: pd.DataFrame) -> pd.DataFrame:
        x, y, decided = np.stack(hotel["x"].to_numpy()), hotel["y"].to_numpy(float), hotel["decision_date"].to_numpy()
        found = []
        for origin in origins:
            known = decided < origin
            if known.sum() < least_rows:
                continue
            try:
                beta = glm_fit.fit(x[known], y[known], "poisson", PENALTY).tolist()
            except (np.linalg.LinAlgError, FloatingPointError):
                beta = None
            found.append((hotel["hotel_id"].iloc[0], origin, int(known.sum()), beta))
        return pd.DataFrame(found, columns=["hotel_id", "origin", "train_rows", "beta"])

    known = rows.where("p_own IS NOT NULL AND p_comp IS NOT NULL AND y IS NOT NULL").select(
        "hotel_id", "decision_date", design(F.col("p_own"), F.col("p_comp"), F.col("lead_time"), F.col("stay_date")).alias("x"), "y")
    return known.repartition(task_partitions(known), "hotel_id").groupBy("hotel_id").applyInPandas(
        fit, "hotel_id string, origin date, train_rows long, beta array<double>")


def backtest_predictions(rows: DataFrame, fits: DataFrame, origins: list[date], least_test: int) -> DataFrame:
    """Both models' forecasts of every test row of each fitted origin with ``least_test`` test rows.

    Columns: hotel_id, origin, model, stay_date, lead_time, train_rows, y and pred. The baseline
    forecasts the mean of the training rows at the same lead, or of all of them where there are none.
    """
    known = rows.where("p_own IS NOT NULL AND p_comp IS NOT NULL AND y IS NOT NULL")
    every = F.array(*[F.lit(o) for o in origins])
    past = known.select("hotel_id", "decision_date", "lead_time", "y", F.explode(F.filter(every, lambda o: o > F.col("decision_date"))).alias("origin"))
    by_lead = past.groupBy(*FIT, "lead_time").agg(F.sum("y").alias("rooms"), F.count(F.lit(1)).alias("n"))
    overall = by_lead.groupBy(*FIT).agg((F.sum("rooms") / F.sum("n")).alias("mean"))
    ahead = F.filter(every, lambda o: (o <= F.col("decision_date")) & (F.trunc(o, "month") == F.trunc("stay_date", "month")))
    test = known.withColumn("origin", F.explode(ahead)).join(fits, FIT)
    enough = test.groupBy(*FIT).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least_test).select(*FIT)
    test = test.join(enough, FIT).join(by_lead, [*FIT, "lead_time"], "left").join(overall, FIT)
    glm = expected_rooms(design(F.col("p_own"), F.col("p_comp"), F.col("lead_time"), F.col("stay_date")), F.col("beta"))
    both = F.array(
        F.struct(F.lit(BASELINE_MODEL).alias("model"), F.coalesce(F.col("rooms") / F.col("n"), F.col("mean")).alias("pred")),
        F.struct(F.lit(MODELS["poisson"]).alias("model"), glm.alias("pred")))
    return test.select(*FIT, "stay_date", "lead_time", "train_rows", "y", F.explode(both).alias("m")).where("m.pred IS NOT NULL").select(
        *FIT, "m.model", "stay_date", "lead_time", "train_rows", "y", "m.pred")


def backtest_errors(predictions: DataFrame) -> DataFrame:
    """One row per hotel, origin and model with its training and test rows and its errors."""
    return predictions.groupBy(*FIT, "model").agg(F.first("train_rows").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"), *metric_aggregates())


def price_scenarios(rows: DataFrame, fits: DataFrame, books: DataFrame, run_date: date, changes: tuple[int, ...], nights: int) -> DataFrame:
    """Rooms still expected for each of the ``nights`` from ``run_date`` on, and what they earn, if the own
    price changes by each of ``changes`` percent.

    ``books`` gives rooms_on_books by hotel and stay. Both prices hold until arrival. Revenue counts no
    more rooms than are left.
    """
    lead = F.datediff("stay_date", F.lit(run_date))
    coming = rows.where(lead.between(0, nights - 1) & (F.col("lead_time") == lead) & F.col("p_own").isNotNull() & F.col("p_comp").isNotNull())
    coming = coming.join(fits.where("beta IS NOT NULL").select("hotel_id", "beta"), "hotel_id").join(books, ["hotel_id", "stay_date"], "left")
    each = coming.withColumn("change_pct", F.explode(F.array(*[F.lit(c) for c in changes]))).withColumn(
        "scenario_price", F.col("p_own") * (1 + F.col("change_pct") / 100))
    # Every lead from now until arrival has its own expectation.
    rooms = F.aggregate(
        F.sequence(F.lit(0), F.col("lead_time")), F.lit(0.0),
        lambda total, k: total + expected_rooms(design(F.col("scenario_price"), F.col("p_comp"), k, F.col("stay_date")), F.col("beta")))
    left = F.greatest(F.col("total_rooms") - F.coalesce("rooms_on_books", F.lit(0)), F.lit(0)).cast("long")
    priced = each.select("hotel_id", "stay_date", "change_pct", F.col("p_own").alias("own_price"), F.col("p_comp").alias("comp_price"), "scenario_price",
                         rooms.alias("expected_rooms"), left.alias("rooms_left"))
    return priced.withColumn("expected_revenue", F.col("scenario_price") * F.least("expected_rooms", F.col("rooms_left").cast("double")))
