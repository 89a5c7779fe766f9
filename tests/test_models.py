"""Model fitting and scoring: checks against MLlib, optimality conditions, planted coefficients
and the hand-computed metric cases."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.config import EvaluationSettings
from staylens.functions import glm_fit
from staylens.operators import evaluation, folds, results


def planted(n=1500, seed=0):
    rng = np.random.default_rng(seed)
    X = np.column_stack([np.ones(n), rng.normal(size=(n, 3))])
    beta = np.array([0.5, 0.3, -0.4, 0.1])
    y = rng.poisson(np.exp(X @ beta)).astype(float)
    return X, y, beta


def test_unpenalised_poisson_matches_mllib(spark):
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import GeneralizedLinearRegression

    X, y, _ = planted(400)
    ours = glm_fit.fit(X, y, "poisson", 0.0)
    df = spark.createDataFrame([(Vectors.dense(x[1:].tolist()), float(t)) for x, t in zip(X, y)], ["features", "label"])
    m = GeneralizedLinearRegression(family="poisson", link="log", maxIter=100, tol=1e-10).fit(df)
    assert np.allclose(ours, [m.intercept, *m.coefficients.toArray()], atol=1e-6)


def test_planted_coefficients_are_recovered():
    X, y, beta = planted(20000, seed=3)
    assert np.allclose(glm_fit.fit(X, y, "poisson", 0.0), beta, atol=0.03)
    assert np.allclose(glm_fit.fit(X, y, "negbin", 0.0, a=0.2), beta, atol=0.03)


@pytest.mark.parametrize("family,a", [("poisson", None), ("negbin", 0.7)])
def test_ridge_optimum_has_zero_gradient(family, a):
    X, y, _ = planted(600, seed=1)
    alpha = 3e-2
    b = glm_fit.fit(X, y, family, alpha, a)
    mu = np.exp(X @ b)
    score = (y - mu) if family == "poisson" else (y - mu) / (1 + a * mu)
    grad = -(X.T @ score) / len(y) + alpha * b
    assert np.max(np.abs(grad)) < 1e-8


def test_rank_deficient_design_gives_least_norm_fit():
    X, y, _ = planted(500, seed=2)
    Xd = np.column_stack([X, X[:, 1]])  # duplicated column
    b = glm_fit.fit(Xd, y, "poisson", 0.0)
    full = glm_fit.fit(X, y, "poisson", 0.0)
    assert np.isclose(b[1], b[-1], atol=1e-6) and np.isclose(b[1] + b[-1], full[1], atol=1e-6)
    se, p, lo, hi = glm_fit.inference(Xd, y, b, "poisson")
    assert np.all(np.isfinite(se)) and np.all(lo <= b) and np.all(b <= hi)


def test_diagnostics_of_null_model():
    y = np.array([0.0, 1.0, 2.0, 5.0])
    X = np.ones((4, 1))
    b = glm_fit.fit(X, y, "poisson", 0.0)
    d = glm_fit.diagnostics(X, y, b, "poisson")
    assert abs(b[0] - math.log(2.0)) < 1e-9
    assert abs(d["deviance"] - d["null_deviance"]) < 1e-9 and abs(d["deviance_r2"]) < 1e-9
    assert d["rank"] == 1 and abs(d["aic"] - (-2 * d["llf"] + 2)) < 1e-9


def test_dispersion_hand_case():
    assert round(glm_fit.dispersion([0, 1, 2, 5]), 6) == 0.666667
    assert glm_fit.dispersion([3]) == 1.0 and glm_fit.dispersion([0, 0]) == 1.0


def test_metrics_hand_case(spark):
    df = spark.createDataFrame([("h", 0.0, 0.5), ("h", 1.0, 1.0), ("h", 2.0, 3.0), ("h", 5.0, 4.0)], "k string, y double, pred double")
    m = evaluation.count_metrics(df, ["k"]).first()
    assert (round(m["mae"], 6), round(m["rmse"], 6), round(m["poisson_deviance"], 6), round(m["wape"], 6),
            round(m["bias"], 6)) == (0.625, 0.75, 0.402394, 0.3125, 0.125)
    zero = spark.createDataFrame([("h", 0.0, 0.0)], "k string, y double, pred double")
    z = evaluation.count_metrics(zero, ["k"]).first()
    assert z["wape"] is None and z["mae"] == pytest.approx(1e-9)


def test_negbin_dispersion_in_spark(spark):
    df = spark.createDataFrame([("h", float(v)) for v in [0, 1, 2, 5]] + [("g", 2.0)], "k string, y double")
    got = {r["k"]: r["nb_dispersion"] for r in evaluation.negbin_dispersion(df, ["k"]).collect()}
    assert round(got["h"], 6) == 0.666667 and got["g"] == 1.0


def test_fold_sizes_and_partition(spark):
    start = date(2025, 7, 1)
    rows = spark.createDataFrame([("h", start + timedelta(days=i), 0) for i in range(243)] + [("small", start, 0)],
                                 "hotel_id string, stay_date date, lead_time int")
    f = folds.grouped_folds(rows, EvaluationSettings())
    sizes = sorted((r["fold"], r["count"]) for r in f.filter("hotel_id = 'h' AND seed = 42").groupBy("fold").count().collect())
    assert [c for _, c in sizes] == [49, 49, 49, 48, 48]
    assert f.filter("hotel_id = 'small'").count() == 0
    per_date = f.filter("hotel_id = 'h'").groupBy("seed", "stay_date").count()
    assert per_date.filter("count != 1").count() == 0 and per_date.count() == 3 * 243
    first = f.filter("hotel_id = 'h' AND seed = 42").orderBy(F.md5(F.concat(F.lit("42:"), F.date_format("stay_date", "yyyy-MM-dd")))).first()
    assert first["fold"] == 1 and first["split_iter"] == 4201


def test_competitor_selection_rule(spark):
    from staylens.operators.glm import select_competitors

    def run(coverages):
        n = 20
        stay = date(2025, 7, 1)
        data = []
        for i in range(n):
            m = {f"t{k}": (1.0 if i < round(c * n) else None) for k, c in enumerate(coverages)}
            data.append(("h", stay + timedelta(days=i), 0, m))
        rows = spark.createDataFrame(data, "hotel_id string, stay_date date, lead_time int, log_comp_price_raw map<string,double>")
        fl = spark.createDataFrame([("h", 42, stay + timedelta(days=i), 1 if i == n - 1 else 2, 4202) for i in range(n)],
                                   "hotel_id string, seed int, stay_date date, fold int, split_iter int")
        kept = spark.createDataFrame([("h", 42, 1, 4201)], "hotel_id string, seed int, fold int, split_iter int")
        out = select_competitors(rows, fl, kept, EvaluationSettings())
        return sorted(r["token"] for r in out.filter("selected").collect())

    # Training rows are the first 19 stays; coverage rounds as in the comments.
    assert run([0.95, 0.85, 0.65, 0.5]) == ["t0", "t1", "t2"]
    assert run([0.95, 0.85, 0.5, 0.4]) == ["t0", "t1", "t2", "t3"]


def test_weighted_portfolio_and_sign_consistency(spark):
    hold = spark.createDataFrame([
        ("a", "s", 4201, 42, 1, "M", "d", 30, 0.4), ("b", "s", 4201, 42, 1, "M", "d", 10, None)],
        "hotel_id string, split_scheme string, split_iter int, seed int, fold int, model string, dataset_used string, "
        "test_rows long, wape double")
    for m in ["mae", "rmse", "poisson_deviance", "bias"]:
        hold = hold.withColumn(m, F.lit(1.0))
    r = results.portfolio_by_split(hold).first()
    assert r["weighted_wape"] == pytest.approx(0.3) and r["hotels_count"] == 2
    inf = spark.createDataFrame([("h", "M", "x", b) for b in [1.0, 2.0, -1.0, 0.0, None]], "hotel_id string, model string, term string, beta double")
    assert results.sign_consistency(inf).first()["sign_consistency"] == pytest.approx(2 / 3)


@pytest.mark.parametrize("family", ["poisson", "negbin"])
def test_fits_that_share_rows_equal_single_fits(family):
    rng = np.random.default_rng(5)
    X = np.column_stack([np.ones(400), rng.normal(4.5, 0.3, 400), rng.normal(size=(400, 3))])
    y = rng.poisson(np.exp(0.3 + 0.2 * X[:, 2])).astype(float)
    train = rng.random((400, 4)) < 0.7
    alpha, a = np.array([1e-4, 1e-3, 1e-2, 1e-1]), None if family == "poisson" else np.array([0.1, 0.2, 0.5, 2.0])
    together = glm_fit.fit_each(X, y, train, alpha, family, a)
    for k in range(4):
        alone = glm_fit.fit(X[train[:, k]], y[train[:, k]], family, alpha[k], None if a is None else a[k])
        assert np.allclose(together[:, k], alone, atol=1e-7)


def test_fits_may_start_from_coefficients_of_their_own():
    X, y, _ = planted(500, seed=6)
    train = np.random.default_rng(7).random((500, 2)).repeat(2, axis=1) < 0.7
    alpha = np.array([1e-4, 1e-1, 1e-4, 1e-1])
    cold = glm_fit.fit_each(X, y, train, alpha, "poisson")
    near = glm_fit.fit_each(X, y, train, alpha, "poisson", start=cold[:, ::-1])
    far = glm_fit.fit_each(X, y, train, alpha, "poisson", start=np.linspace(-2, 2, 16).reshape(4, 4))
    assert np.allclose(near, cold, atol=1e-8) and np.allclose(far, cold, atol=1e-8)
