"""The evaluation on modelling rows built by the test, against brute-force recomputation."""

import tempfile
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.config import EvaluationSettings
from staylens.functions import glm_fit
from staylens.operators import glm
from staylens.plans.evaluation import EvaluationRun, Store
from staylens.sources.model_input_io import MODEL_INPUT_SCHEMA

SETTINGS = EvaluationSettings(seeds=(42,))


@pytest.fixture(scope="module")
def run(spark):
    rng = np.random.default_rng(4)
    rows = []
    start = date(2025, 7, 1)
    for h, n_stays in (("A", 60), ("B", 10)):  # B is too small to model
        for i in range(n_stays):
            stay = start + timedelta(days=i)
            for lead in range(8):
                own = float(rng.uniform(80, 160)) if rng.random() > 0.1 else None
                comps = {"c1": float(rng.uniform(80, 160)), "c2": (float(rng.uniform(80, 160)) if rng.random() > 0.5 else None)}
                y = float(rng.poisson(2 + (lead == 0)))
                r = {f.name: None for f in MODEL_INPUT_SCHEMA.fields}
                r.update(hotel_id=h, stay_date=stay, decision_date=stay - timedelta(days=lead), lead_time=lead, dba=lead,
                         dba_norm_7=lead / 7, stay_dow=stay.weekday(), stay_month=stay.month, total_rooms=50,
                         own_price_selected=own, own_price_selected_type="bar", own_price_selection_reason="r",
                         own_price_selected_missing=int(own is None), log_own_price_selected=None if own is None else float(np.log(own)),
                         comp_count_available=sum(v is not None for v in comps.values()), comp_price_raw=comps,
                         log_comp_price_raw={k: (None if v is None else float(np.log(v))) for k, v in comps.items()},
                         target_gross_rooms_pickup=y, target_gross_bookings=y)
                for k in range(1, 8):
                    r[f"dba_{k}"] = int(lead == k)
                for name, val, per in (("woy", stay.isocalendar()[1], 53), ("month", stay.month, 12), ("dow", stay.weekday(), 7)):
                    r[f"sin_{name}"] = float(np.sin(2 * np.pi * val / per))
                    r[f"cos_{name}"] = float(np.cos(2 * np.pi * val / per))
                rows.append(r)
    df = spark.createDataFrame([tuple(r[f.name] for f in MODEL_INPUT_SCHEMA.fields) for r in rows], MODEL_INPUT_SCHEMA)
    return EvaluationRun(spark, df, Store(spark, tempfile.mkdtemp(prefix="staylens-eval-")), SETTINGS), pd.DataFrame(rows)


def test_folds_only_for_eligible_hotels(run):
    r, _ = run
    assert {x[0] for x in r.kept.select("hotel_id").distinct().collect()} == {"A"}
    sizes = sorted(x["test_rows"] for x in r.kept.collect())
    assert sum(sizes) == 480 and max(sizes) - min(sizes) <= 8


def test_lead_time_mean_baseline_matches_brute_force(run):
    r, pdf = run
    preds = r.baseline_predictions().toPandas()
    folds = r.folds.toPandas()
    a = pdf[pdf.hotel_id == "A"].merge(folds, on=["hotel_id", "stay_date"])
    for split_iter, got in preds.groupby("split_iter"):
        fold = split_iter % 100
        train, test = a[a.fold != fold], a[a.fold == fold]
        means = train.groupby("dba")["target_gross_rooms_pickup"].mean()
        exp = test.assign(pred=test.dba.map(means).fillna(train.target_gross_rooms_pickup.mean()))
        m = got.merge(exp, on=["stay_date", "lead_time"])
        assert len(m) == len(test) and np.allclose(m.pred_x, m.pred_y)


def test_glm_predictions_match_a_direct_fit(run):
    r, _ = run
    cc = r.complete_cases().toPandas()
    runs = r.glm_runs().toPandas()
    assert len(runs) > 0
    split = int(runs.split_iter.iloc[0])
    pen = r.penalty().toPandas()
    alpha = float(pen[(pen.split_iter == split) & (pen.family == "poisson")].alpha_selected.iloc[0])
    rows = cc[cc.split_iter == split]
    X = np.column_stack([np.ones(len(rows)), np.stack(rows.x.to_numpy())])
    tr = ~rows.is_test.to_numpy()
    beta = glm_fit.fit(X[tr], rows.y.to_numpy()[tr], "poisson", alpha)
    exp = pd.DataFrame({"stay_date": rows.stay_date[~tr], "lead_time": rows.lead_time[~tr], "e": np.exp(X[~tr] @ beta)})
    got = r.glm_predictions("poisson").filter(F.col("split_iter") == split).toPandas().merge(exp, on=["stay_date", "lead_time"])
    assert len(got) == (~tr).sum() and np.allclose(got.pred, got.e, rtol=1e-6)


def test_holdout_has_every_model_and_consistent_metrics(run):
    r, _ = run
    h = r.holdout().toPandas()
    assert set(h.model) == {"Baseline_DBA_Mean", "Poisson_GLM_RegLogPrice", "NegBin_GLM_RegLogPrice"}
    base = h[h.model == "Baseline_DBA_Mean"]
    preds = r.baseline_predictions().toPandas()
    for _, row in base.iterrows():
        p = preds[preds.split_iter == row.split_iter]
        assert row.test_rows == len(p)
        assert np.isclose(row.mae, np.mean(np.abs(p.y - np.maximum(p.pred, 1e-9))))
    assert (h.own_price_selected_type == "bar").all()


def test_models_are_compared_with_the_baseline_on_the_same_rows(run):
    r, _ = run
    base = r.baseline_predictions().toPandas().set_index(["split_iter", "stay_date", "lead_time"]).pred
    own = r.glm_predictions("poisson").toPandas()
    for row in r.versus_baseline().where("model = 'Poisson_GLM_RegLogPrice'").collect():
        p = own[own.split_iter == row.split_iter]
        theirs = base.loc[list(zip(p.split_iter, p.stay_date, p.lead_time))].to_numpy()
        assert row.test_rows == len(p) and np.isclose(row.baseline_mae, np.mean(np.abs(p.y - theirs)))
        assert np.isclose(row.mae_improvement, row.baseline_mae - np.mean(np.abs(p.y - p.pred)))


def test_folds_cover_small_hotels_too(run):
    from staylens.operators import folds

    r, _ = run
    all_folds = folds.grouped_folds(r.rows, r.settings)
    assert {x[0] for x in all_folds.select("hotel_id").distinct().collect()} == {"A", "B"}
    assert all_folds.filter("hotel_id = 'B'").count() == 10  # 10 stays x 1 seed


def test_every_planned_fit_has_a_status(run):
    found = {(r.hotel_id, r.split_iter, r.model, r.dataset_used): (r.status, r.reason, r.error) for r in run[0].status().collect()}
    assert len(found) == 2 * 5 * 3
    assert {v for k, v in found.items() if k[0] == "B"} == {("skipped", "hotel_rows", None)}
    done = {k for k, v in found.items() if v == ("completed", None, None)}
    assert done == {(r.hotel_id, r.split_iter, r.model, r.dataset_used) for r in run[0].holdout().collect()}


def test_penalty_has_the_lowest_mean_error_over_inner_folds(run):
    r = run[0]
    cases = r.complete_cases().where("NOT is_test")
    folds = glm.inner_dates(cases, SETTINGS).toPandas()
    cases, chosen = cases.toPandas(), r.penalty().collect()
    assert {(c.split_iter, c.family) for c in chosen} == {(i, f) for i in cases["split_iter"].unique() for f in ("poisson", "negbin")}
    for c in chosen[:4]:
        own = cases[cases["split_iter"] == c.split_iter].merge(folds[folds["family"] == c.family], on=["split_iter", "stay_date"])
        x, y = np.column_stack([np.ones(len(own)), np.stack(own["x"])]), own["y"].to_numpy()
        means = {}
        for alpha in SETTINGS.alphas:
            errors = []
            for fold in own["row_inner"].unique():
                held = (own["row_inner"] == fold).to_numpy()
                spread = glm_fit.dispersion(y[~held]) if c.family == "negbin" else None
                beta = glm_fit.fit(x[~held], y[~held], c.family, alpha, spread)
                errors.append(np.mean(np.abs(y[held] - np.exp(x[held] @ beta))))
            means[alpha] = np.mean(errors)
        assert c.inner_mae == pytest.approx(min(means.values()), rel=1e-5)
        assert means[c.alpha_selected] == pytest.approx(c.inner_mae, rel=1e-5)


def test_size_gates_count_the_rows_of_each_fold(run):
    gates = run[0].size_gates().collect()
    assert {(r.hotel_id, r.train_rows, r.passed) for r in gates if r.gate == "hotel"} == {("A", 480, True), ("B", 80, False)}
    full = [r for r in gates if r.dataset_used == "full_input"]
    assert len(full) == 5 and all((r.train_rows, r.test_rows, r.passed) == (384, 96, True) for r in full)
    cases = {r.split_iter: r.train_rows for r in gates if r.gate == "outer_fold" and r.dataset_used == "complete_case"}
    inner = [r for r in gates if r.gate == "inner_fold"]
    assert inner and all(r.train_rows + r.test_rows == cases[r.split_iter] for r in inner)
    assert all(r.passed == (r.train_rows >= 80 and r.test_rows >= 20) for r in inner)


def test_a_failing_fit_leaves_the_others_in_place(spark):
    day = date(2025, 9, 1)
    # The vectors of "bad" differ in length, so no design matrix can be built from them.
    rows = [(h, 4201, day, i % 8, i % 4 == 0, [float(i % 3)] * (1 + (h == "bad" and i % 2)), float(i % 5)) for h in ("bad", "good") for i in range(40)]
    cases = spark.createDataFrame(rows, "hotel_id string, split_iter int, stay_date date, lead_time int, is_test boolean, x array<double>, y double")
    runs = cases.select("hotel_id", "split_iter").distinct()
    penalty = runs.select("*", F.lit("poisson").alias("family"), F.lit(0.1).alias("alpha_selected"))
    fits = glm.fit_glms(cases, runs, penalty, runs.withColumn("nb_dispersion", F.lit(1.0))).collect()
    assert [(r.kind, r.error.split(":")[0]) for r in fits if r.hotel_id == "bad"] == [("error", "ValueError")]
    assert sum(r.kind == "pred" for r in fits if r.hotel_id == "good") == 10


def test_modelling_rows_are_stored_once_for_all_splits(run):
    shared = run[0].shared_cases()
    assert shared.count() == shared.select("hotel_id", "stay_date", "lead_time").distinct().count()
    assert shared.selectExpr("sum(size(train) + size(test))").first()[0] == run[0].complete_cases().count()


def test_cases_are_counted_before_each_split_gets_a_row(run):
    r = run[0]
    plan = glm.glm_runs(r.shared_cases(), r.split_columns(), SETTINGS)._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate(keys=[hotel_id" in plan.partition("Generate inline")[2]


def test_predictions_are_not_sent_whole_to_every_task(run):
    plan = run[0].versus_baseline()._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_terms_are_not_sent_whole_to_every_task(run):
    plan = run[0].glm_inference()._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [hotel_id" in plan
