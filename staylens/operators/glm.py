"""Ridge-penalised Poisson and negative binomial GLMs per hotel and outer fold, as Spark jobs.

Competitor selection, feature lists, complete cases, inner folds, dispersion, scoring and metrics
are DataFrame operations. Every modelling row is kept once, with the splits that it trains and
tests. Only the fits run in Python: one group per hotel, which holds at most its stay dates times
the lead times, so no group grows with the number of hotels. Groups are hash-partitioned
explicitly so adaptive execution does not fold these small but CPU-heavy groups into a few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import ship_package, task_partitions

from staylens.config import EvaluationSettings
from staylens.functions import glm_fit
from staylens.operators.folds import assign_folds

# Regressors of both GLMs besides the chosen competitor log prices.
BASE_FEATURES = ["log_own_price_selected", "dba_1", "dba_2", "dba_3", "dba_4", "dba_5", "dba_6", "dba_7",
                 "sin_woy", "cos_woy", "sin_month", "cos_month", "sin_dow", "cos_dow"]
COMP_PREFIX = "log_comp_price_raw__"
MODELS = {"poisson": "Poisson_GLM_RegLogPrice", "negbin": "NegBin_GLM_RegLogPrice"}
FAMILIES = ["poisson", "negbin"]


def hotel_tokens(rows: DataFrame) -> DataFrame:
    """The competitor tokens present in each hotel's log competitor prices."""
    return rows.select("hotel_id", F.explode(F.map_keys("log_comp_price_raw")).alias("token")).distinct()


def select_competitors(rows: DataFrame, folds: DataFrame, kept: DataFrame,
                       settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """Training coverage of each of the hotel's tokens per outer fold, its rank and whether the
    GLMs use it. Coverage is (hotel count - fold count) / (hotel rows - fold rows).

    Rows are counted per stay date before they meet the folds, which hold each date once per seed."""
    of_date = folds.select("hotel_id", "seed", "stay_date", F.col("fold").alias("row_fold"))
    dates = rows.groupBy("hotel_id", "stay_date").agg(F.count(F.lit(1)).alias("n"))
    rows_per = dates.join(of_date, ["hotel_id", "stay_date"]).groupBy("hotel_id", "seed", "row_fold").agg(F.sum("n").alias("n"))
    cells = rows.select("hotel_id", "stay_date", F.explode("log_comp_price_raw").alias("token", "v")).groupBy(
        "hotel_id", "stay_date", "token").agg(F.count("v").alias("c"))
    nn = cells.join(of_date, ["hotel_id", "stay_date"]).groupBy("hotel_id", "seed", "row_fold", "token").agg(F.sum("c").alias("c"))
    grid = rows_per.join(hotel_tokens(rows), "hotel_id").join(nn, ["hotel_id", "seed", "row_fold", "token"], "left")
    grid = grid.fillna(0, ["c"])
    w_tot = Window.partitionBy("hotel_id", "seed", "token")
    grid = grid.withColumn("_tc", F.sum("c").over(w_tot)).withColumn("_tn", F.sum("n").over(w_tot))
    cov = grid.select("hotel_id", "seed", F.col("row_fold").alias("fold"), "token",
                      ((F.col("_tc") - F.col("c")) / (F.col("_tn") - F.col("n"))).alias("coverage"))
    cov = cov.join(kept.select("hotel_id", "seed", "fold", "split_iter"), ["hotel_id", "seed", "fold"])
    w = Window.partitionBy("hotel_id", "split_iter").orderBy(F.col("coverage").desc(), F.col("token"))
    wg = Window.partitionBy("hotel_id", "split_iter")
    cov = cov.withColumn("rank", F.row_number().over(w).cast("int"))
    cov = cov.withColumn("_hi", F.count_if(F.col("coverage") >= settings.comp_coverage).over(wg))
    sel = F.when(F.col("_hi") >= settings.comp_coverage_count,
                 (F.col("coverage") >= settings.comp_coverage) & (F.col("rank") <= settings.max_glm_competitors)).otherwise(
        F.col("rank") <= settings.max_glm_competitors)
    return cov.select("hotel_id", "split_iter", "token", "coverage", "rank", sel.alias("selected"))


def selected_tokens(selection: DataFrame) -> DataFrame:
    """Per (hotel, split_iter) the selected tokens in rank order (kept folds without tokens get [])."""
    s = selection.filter("selected").groupBy("hotel_id", "split_iter").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "token"))), lambda e: e["token"]).alias("tokens"))
    return s


def glm_features(kept: DataFrame, selection: DataFrame) -> DataFrame:
    """The regressor list per kept (hotel, split_iter): base features, then chosen competitors."""
    toks = kept.select("hotel_id", "split_iter").join(selected_tokens(selection), ["hotel_id", "split_iter"], "left")
    names = F.concat(F.array(*[F.lit(f) for f in BASE_FEATURES]),
                     F.transform(F.coalesce(F.col("tokens"), F.array().cast("array<string>")),
                                 lambda t: F.concat(F.lit(COMP_PREFIX), t)))
    return toks.select("hotel_id", "split_iter", F.posexplode(names).alias("position", "feature"))


def split_columns(kept: DataFrame, selection: DataFrame) -> DataFrame:
    """Per kept (hotel, split_iter) the places (from 0) of its features among the hotel's regressors:
    the base features, then ``hotel_tokens``, all tokens that any of its splits chose."""
    toks = kept.select("hotel_id", "split_iter").join(selected_tokens(selection), ["hotel_id", "split_iter"], "left")
    toks = toks.withColumn("tokens", F.coalesce(F.col("tokens"), F.array().cast("array<string>")))
    all_tokens = toks.groupBy("hotel_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("tokens")))).alias("hotel_tokens"))
    n = len(BASE_FEATURES)
    places = F.transform("tokens", lambda t: (F.array_position("hotel_tokens", t) + (n - 1)).cast("int"))
    return toks.join(all_tokens, "hotel_id").select(
        "hotel_id", "split_iter", "tokens", "hotel_tokens", F.concat(F.array(*[F.lit(i) for i in range(n)]), places).alias("columns"))


def shared_cases(rows: DataFrame, folds: DataFrame, columns: DataFrame,
                 settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """Each row with a target and all base features, once: its target y, the hotel's regressors x
    and the splits whose models it trains and tests as a complete case (arrays ``train`` and ``test``)."""
    y = F.col(settings.primary_target)
    base = F.array(*[F.col(c).cast("double") for c in BASE_FEATURES])
    r = rows.select("hotel_id", "stay_date", "lead_time", base.alias("base"), "log_comp_price_raw", y.alias("y"))
    r = r.filter(F.col("y").isNotNull() & F.forall("base", lambda v: v.isNotNull()))
    held = folds.groupBy("hotel_id", "stay_date").agg(F.collect_list("split_iter").alias("held"))
    tokens = columns.groupBy("hotel_id").agg(F.first("hotel_tokens").alias("hotel_tokens"))
    splits = columns.groupBy("hotel_id").agg(F.collect_list(F.struct("split_iter", "tokens")).alias("splits"))
    price = lambda t: F.element_at("log_comp_price_raw", t)
    r = r.join(tokens, "hotel_id").select(
        "hotel_id", "stay_date", "lead_time", "y", F.concat("base", F.transform("hotel_tokens", price)).alias("x"),
        F.filter("hotel_tokens", lambda t: price(t).isNull()).alias("missing"))
    r = r.join(held, ["hotel_id", "stay_date"]).join(splits, "hotel_id")
    complete = F.transform(F.filter("splits", lambda s: ~F.arrays_overlap(s["tokens"], "missing")), lambda s: s["split_iter"])
    r = r.select("hotel_id", "stay_date", "lead_time", "y", "x", "held", complete.alias("complete"))
    return r.select("hotel_id", "stay_date", "lead_time", "y", "x", F.array_except("complete", "held").alias("train"),
                    F.array_intersect("complete", "held").alias("test"))


def cases_by_split(shared: DataFrame, *values: str) -> DataFrame:
    """One row per complete case and split: hotel, seed, fold, split_iter, is_test and ``values``."""
    part = lambda name: F.transform(name, lambda i: F.struct(i.alias("split_iter"), F.lit(name == "test").alias("is_test")))
    r = shared.select("hotel_id", *values, F.inline(F.concat(part("train"), part("test"))))
    return r.select("hotel_id", F.floor(F.col("split_iter") / 100).cast("int").alias("seed"), (F.col("split_iter") % 100).alias("fold"),
                    "split_iter", "is_test", *values)


def complete_cases(shared: DataFrame, columns: DataFrame) -> DataFrame:
    """Fold rows whose target and every chosen feature are present, with the feature vector x."""
    cases = cases_by_split(shared, "stay_date", "lead_time", "x", "y").join(columns, ["hotel_id", "split_iter"])
    return cases.withColumn("x", F.transform("columns", lambda i: F.get("x", i))).drop("columns", "tokens", "hotel_tokens")


def glm_runs(shared: DataFrame, columns: DataFrame, settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """(hotel, split_iter) where the GLMs run, with complete-case train and test counts.

    Rows that share their splits are counted before each split gets a row."""
    alike = shared.groupBy("hotel_id", "train", "test").agg(F.count(F.lit(1)).alias("rows"))
    total = lambda rows: F.sum(F.when(rows, F.col("rows")).otherwise(0))
    n = cases_by_split(alike, "rows").groupBy("hotel_id", "seed", "fold", "split_iter").agg(
        total(~F.col("is_test")).alias("train_rows"), total(F.col("is_test")).alias("test_rows"))
    n = n.join(columns.select("hotel_id", "split_iter", "columns", F.size("columns").alias("n_features")), ["hotel_id", "split_iter"])
    return n.filter((F.col("train_rows") >= settings.min_train) & (F.col("test_rows") >= settings.min_test)
                    & (F.col("n_features") >= settings.min_glm_features))


def training_cases(shared: DataFrame, runs: DataFrame, *values: str) -> DataFrame:
    """The training rows of every run, with ``values`` only."""
    return cases_by_split(shared.withColumn("test", F.slice("test", 1, 0)), *values).join(
        runs.select("hotel_id", "split_iter"), ["hotel_id", "split_iter"], "left_semi")


def outer_dispersion(shared: DataFrame, runs: DataFrame) -> DataFrame:
    """Negative binomial dispersion of each run's complete-case training targets."""
    from staylens.operators.evaluation import negbin_dispersion

    return negbin_dispersion(training_cases(shared, runs, "y"), ["hotel_id", "split_iter"])


def inner_dates(train: DataFrame, settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """The inner fold (row_inner) of each stay date in the outer training rows, per run and family."""
    dates = train.select("hotel_id", "split_iter", "seed", "fold", "stay_date").distinct().withColumn(
        "family", F.explode(F.array(*[F.lit(f) for f in FAMILIES])))
    dates = dates.withColumn("_iseed", F.col("seed") + F.col("fold") + F.when(F.col("family") == "negbin", F.lit(100)).otherwise(F.lit(0)))
    inner = assign_folds(dates, ["hotel_id", "split_iter", "family"], F.col("_iseed"), settings.inner_splits)
    return inner.select("hotel_id", "split_iter", "family", "stay_date", F.col("fold").alias("row_inner"))


def _by_hotel(rows: DataFrame, plan: DataFrame):
    """Each hotel's rows beside its plan of fits; rows aren't copied per fit."""
    n = task_partitions(rows)
    plan = plan.toDF(*plan.columns)  # both sides may come from one table, which Spark can't tell apart
    return rows.repartition(n, "hotel_id").groupBy("hotel_id").cogroup(plan.repartition(n, "hotel_id").groupBy("hotel_id"))


INNER_SCHEMA = "hotel_id string, split_iter int, family string, inner_fold int, alpha double, mae double"


def select_penalty(shared: DataFrame, runs: DataFrame, settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """Ridge penalty per run and family by inner grouped cross-validation on the outer training
    rows; the lowest mean inner MAE wins, ties to the smaller penalty; no usable fold gives the
    smallest penalty and a NULL MAE."""
    ship_package(shared.sparkSession)
    dates = shared.select("hotel_id", "stay_date", "train", "test").distinct()  # not a row per lead time
    inner = inner_dates(training_cases(dates, runs, "stay_date"), settings)
    plan = inner.groupBy("hotel_id", "split_iter", "family").agg(
        F.collect_list(F.struct(F.unix_date("stay_date").alias("day"), F.col("row_inner").cast("int").alias("fold"))).alias("dates"))
    plan = plan.join(runs.select("hotel_id", "split_iter", "columns"), ["hotel_id", "split_iter"]).select(
        "hotel_id", "split_iter", "family", "columns", F.col("dates.day").alias("days"), F.col("dates.fold").alias("inner_folds"))
    fn = glm_fit.inner_grid_task(list(settings.alphas), settings.inner_splits, settings.inner_min_train,
                                 settings.inner_min_test)
    rows = shared.select("hotel_id", F.unix_date("stay_date").alias("day"), "x", "y", "train", "test")
    scores = _by_hotel(rows, plan).applyInArrow(fn, INNER_SCHEMA)
    mean = scores.groupBy("hotel_id", "split_iter", "family", "alpha").agg(F.avg("mae").alias("mae"))
    best = mean.groupBy("hotel_id", "split_iter", "family").agg(F.min(F.struct("mae", "alpha")).alias("b"))
    all_runs = runs.select("hotel_id", "split_iter").withColumn("family", F.explode(F.array(*[F.lit(f) for f in FAMILIES])))
    out = all_runs.join(best, ["hotel_id", "split_iter", "family"], "left")
    return out.select("hotel_id", "split_iter", "family",
                      F.coalesce(F.col("b.alpha"), F.lit(min(settings.alphas))).alias("alpha_selected"),
                      F.col("b.mae").alias("inner_mae"))


FIT_SCHEMA = ("hotel_id string, split_iter int, family string, kind string, stay_date date, lead_time int, "
              "y double, pred double, term_index int, beta double, pvalue double, ci_low double, ci_high double, "
              "deviance double, null_deviance double, deviance_r2 double, mcfadden_r2 double, aic double, "
              "bic double, nobs long, error string")


def fit_glms(cases: DataFrame, runs: DataFrame, penalty: DataFrame, dispersion: DataFrame) -> DataFrame:
    """Final penalised fit (test predictions) and unpenalised refit (coefficients, diagnostics)
    per run and family, as one generic table with a ``kind`` column.

    ``cases`` are shared cases, or rows of single splits (split_iter, is_test) with all regressors.
    """
    ship_package(cases.sparkSession)
    if "split_iter" in cases.columns:
        only = lambda wanted: F.when(wanted, F.array("split_iter")).otherwise(F.array().cast("array<int>"))
        cases = cases.withColumns({"train": only(~F.col("is_test")), "test": only(F.col("is_test"))})
    columns = F.col("columns") if "columns" in runs.columns else F.lit(None).cast("array<int>").alias("columns")
    plan = penalty.join(dispersion.select("hotel_id", "split_iter", "nb_dispersion"), ["hotel_id", "split_iter"], "left").join(
        runs.select("hotel_id", "split_iter", columns), ["hotel_id", "split_iter"]).select(
        "hotel_id", "split_iter", "family", "columns", "alpha_selected", "nb_dispersion")
    rows = cases.select("hotel_id", "stay_date", "lead_time", "x", "y", "train", "test")
    return _by_hotel(rows, plan).applyInArrow(glm_fit.final_fit_task, FIT_SCHEMA)


def glm_predictions(fits: DataFrame, family: str) -> DataFrame:
    return fits.filter((F.col("kind") == "pred") & (F.col("family") == family)).select(
        "hotel_id", "split_iter", "stay_date", "lead_time", F.lit(MODELS[family]).alias("model"),
        F.lit("complete_case").alias("dataset_used"), "y", "pred")


def glm_inference(fits: DataFrame, features: DataFrame) -> DataFrame:
    """Coefficient rows per term: 'const' for the intercept, else the feature name."""
    coef = fits.filter(F.col("kind") == "coef")
    names = features.select("hotel_id", "split_iter", (F.col("position") + 1).alias("term_index"), "feature")
    # Names have a row per term, far more than the file of selected competitors that they are made from.
    out = coef.join(names.hint("merge"), ["hotel_id", "split_iter", "term_index"], "left")
    model = F.when(F.col("family") == "poisson", MODELS["poisson"]).otherwise(MODELS["negbin"])
    return out.select("hotel_id", "split_iter", model.alias("model"),
                      F.when(F.col("term_index") == 0, "const").otherwise(F.col("feature")).alias("term"),
                      "beta", "pvalue", "ci_low", "ci_high")


def glm_diagnostics(fits: DataFrame, runs: DataFrame, penalty: DataFrame, dispersion: DataFrame) -> DataFrame:
    d = fits.filter(F.col("kind") == "diag").join(runs.select("hotel_id", "split_iter", "train_rows", "test_rows"),
                                                  ["hotel_id", "split_iter"])
    d = d.join(penalty, ["hotel_id", "split_iter", "family"], "left").join(dispersion, ["hotel_id", "split_iter"], "left")
    model = F.when(F.col("family") == "poisson", MODELS["poisson"]).otherwise(MODELS["negbin"])
    return d.select("hotel_id", "split_iter", model.alias("model"), "train_rows", "test_rows", "nobs",
                    "alpha_selected",
                    F.when(F.col("family") == "negbin", F.col("nb_dispersion")).alias("nb_dispersion_used"),
                    "deviance", "null_deviance", "deviance_r2", "mcfadden_r2", "aic", "bic")
