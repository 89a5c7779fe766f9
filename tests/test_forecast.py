"""Backtest and price scenarios against direct computation on made-up rows, and seeded folds."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.config import EvaluationSettings
from staylens.functions import glm_fit
from staylens.operators import folds, forecast

ORIGINS = [date(2025, 10, 1), date(2025, 11, 1)]
SCHEMA = "hotel_id string, stay_date date, decision_date date, lead_time int, total_rooms long, y double, p_own double, p_comp double"


def _panel(until: date) -> pd.DataFrame:
    rng = np.random.default_rng(2)
    rows = []
    for i in range((date(2025, 11, 30) - date(2025, 8, 20)).days):
        stay = date(2025, 8, 20) + timedelta(days=i)
        for lead in range(8):
            own, comp, y = rng.uniform(80, 160), rng.uniform(80, 160), float(rng.poisson(1.5))
            rows.append(("A", stay, stay - timedelta(days=lead), lead, 20, y, own if rng.random() > 0.1 else None, comp))
    rows += [("B", *r[1:]) for r in rows[:160]]
    panel = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    return panel[panel.decision_date < until]


def _x(r, own=None, lead=None):
    dow, lead = 2 * np.pi * r.stay_date.weekday() / 7, r.lead_time if lead is None else lead
    return [1.0, np.log(own or r.p_own), np.log(r.p_comp), *[float(lead == k) for k in range(1, 8)], np.sin(dow), np.cos(dow)]


def _spark_rows(spark, panel):
    return spark.createDataFrame([tuple(None if v != v else v for v in r) for r in panel.itertuples(index=False)], SCHEMA)


def test_backtest_equals_direct_fits_on_earlier_days(spark):
    panel = _panel(date(2026, 1, 1))
    rows = _spark_rows(spark, panel)
    fits = forecast.fit_by_origin(rows, ORIGINS, 140)
    found = {(r.hotel_id, r.origin, r.model): r for r in forecast.backtest_errors(forecast.backtest_predictions(rows, fits, ORIGINS, 28)).collect()}
    assert len(found) == 4 and {k[0] for k in found} == {"A"}  # B has no stays in the months of the origins
    usable = panel[panel.p_own.notna() & (panel.hotel_id == "A")]
    for origin in ORIGINS:
        train = usable[usable.decision_date < origin]
        test = usable[(usable.decision_date >= origin) & (usable.stay_date.map(lambda d: d.replace(day=1)) == origin)]
        beta = glm_fit.fit(np.array([_x(r) for r in train.itertuples()]), train.y, "poisson", 1e-4)
        forecasts = {"Poisson_GLM_RegLogPrice": np.exp(np.array([_x(r) for r in test.itertuples()]) @ beta),
                     "Baseline_DBA_Mean": test.lead_time.map(train.groupby("lead_time").y.mean()).to_numpy()}
        for model, pred in forecasts.items():
            row = found["A", origin, model]
            assert (row.train_rows, row.test_rows) == (len(train), len(test))
            assert row.mae == pytest.approx(np.mean(np.abs(test.y - pred)), rel=1e-6)
            assert row.bias == pytest.approx(np.mean(pred - test.y), abs=1e-6)


def test_later_rows_never_change_a_fit(spark):
    before = forecast.fit_by_origin(_spark_rows(spark, _panel(ORIGINS[0])), ORIGINS[:1], 140).collect()
    after = forecast.fit_by_origin(_spark_rows(spark, _panel(date(2026, 1, 1))), ORIGINS[:1], 140).collect()
    assert sorted(before) == sorted(after) and len(before) == 2


def test_scenarios_follow_the_price_and_never_sell_more_than_is_left(spark):
    panel = _panel(date(2026, 1, 1))
    rows = _spark_rows(spark, panel)
    fits = forecast.fit_by_origin(rows, ORIGINS[1:], 140).where("hotel_id = 'A'")
    stays = [(ORIGINS[1] + timedelta(days=i)) for i in range(7)]
    books = spark.createDataFrame([("A", s, 25 if i == 0 else 20 - i) for i, s in enumerate(stays)], "hotel_id string, stay_date date, rooms_on_books long")
    found = forecast.price_scenarios(rows, fits, books, ORIGINS[1], (-20, 0, 20), 7).collect()
    beta = np.array(fits.first().beta)
    held = {r.stay_date: r for r in panel[panel.p_own.notna() & (panel.hotel_id == "A")].itertuples() if (r.stay_date - ORIGINS[1]).days == r.lead_time}
    assert {(r.stay_date, r.change_pct) for r in found} == {(s, c) for s in stays if s in held for c in (-20, 0, 20)} and len(found) >= 12
    for r in found:
        i, own = stays.index(r.stay_date), held[r.stay_date].p_own * (1 + r.change_pct / 100)
        rooms = sum(np.exp(np.array(_x(held[r.stay_date], own, lead)) @ beta) for lead in range(i + 1))
        assert r.scenario_price == pytest.approx(own) and r.expected_rooms == pytest.approx(rooms)
        assert r.rooms_left == i and r.expected_revenue == pytest.approx(own * min(rooms, i))


def test_seeded_folds_equal_numpys_shuffle(spark):
    start = date(2025, 7, 1)
    rows = spark.createDataFrame([(h, start + timedelta(days=i)) for h, n in (("A", 43), ("B", 43), ("C", 10), ("D", 4)) for i in range(n)], "hotel_id string, stay_date date")
    found = {(r.hotel_id, r.seed, (r.stay_date - start).days): r.fold for r in folds.shuffled_folds(rows, EvaluationSettings()).collect()}
    expected = {}
    for hotel, n in (("A", 43), ("B", 43), ("C", 10)):
        for seed in (42, 52, 62):
            dates = np.arange(n)
            np.random.RandomState(seed).shuffle(dates)
            for fold, chunk in enumerate(np.array_split(dates, 5), 1):
                expected |= {(hotel, seed, int(i)): fold for i in chunk}
    assert found == expected
    assert found["C", 42, 8] == found["C", 42, 1] == 1
    assert folds.shuffled_folds(rows.where(F.lit(False))).count() == 0
