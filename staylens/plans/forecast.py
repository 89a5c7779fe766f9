"""Jobs that look ahead: a backtest of the demand models, and revenue under changed prices."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import EvaluationSettings
from staylens.operators import forecast
from staylens.operators.insights import occupancy_asof
from staylens.plans.baseline import BaselineInputs
from staylens.session import materialize, work_path
from staylens.sources.sinks import read_back, write_table

#: Origins of the default backtest.
ORIGINS = (date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1), date(2026, 1, 1), date(2026, 2, 1))
PRICE_CHANGES = (-20, -10, 0, 10, 20)
NIGHTS = 7


def forecast_backtest(spark: SparkSession, data_dir: str, origins: tuple[date, ...] = ORIGINS, output_dir: str | None = None) -> DataFrame:
    """Errors of the lead-time mean and of a Poisson GLM per hotel and origin, each fitted on earlier days only.

    The forecasts of all test rows are written to ``output_dir``/predictions.
    """
    parts, s = BaselineInputs(spark, data_dir).parts(), EvaluationSettings()
    rows = materialize(forecast.priced_rows(parts.demand_rows, parts.cleaned), "priced-rows")
    fits = materialize(forecast.fit_by_origin(rows, list(origins), s.min_train), "origin-fits")
    predictions = forecast.backtest_predictions(rows, fits, list(origins), s.min_test)
    path = write_table(predictions, f"{output_dir or work_path(spark, 'backtest')}/predictions")
    return forecast.backtest_errors(read_back(spark, path, predictions))


def price_scenario_forecast(spark: SparkSession, data_dir: str, run_date: date = date(2026, 2, 1)) -> DataFrame:
    """Expected rooms and revenue of the week from ``run_date`` on under five own-price changes."""
    inputs = BaselineInputs(spark, data_dir)
    parts = inputs.parts()
    rows = materialize(forecast.priced_rows(parts.demand_rows, parts.cleaned), "priced-rows")
    fits = forecast.fit_by_origin(rows, [run_date], EvaluationSettings().min_train)
    yesterday = parts.scaffold.where((F.col("decision_date") == F.lit(run_date - timedelta(days=1))) & (F.col("stay_date") >= F.lit(run_date)))
    books = occupancy_asof(yesterday, inputs.src.reservations, inputs.settings).select("hotel_id", "stay_date", "rooms_on_books")
    return forecast.price_scenarios(rows, fits, books, run_date, PRICE_CHANGES, NIGHTS)
