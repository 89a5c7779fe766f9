"""The model evaluation: folds, the lead-time baseline and count GLMs for every hotel, their
holdout metrics, coefficients and summary tables.

One ``EvaluationRun`` holds the modelling rows of a run. Its fit tables are written under the
session's checkpoint folder, in a folder named by a fingerprint of the inputs and settings, so
every report reads the same fits and a restarted run reuses finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.config import EvaluationSettings, PanelSettings
from staylens.operators import evaluation, features, folds, glm, results, run_status, scope, tree_features as trees
from staylens.plans.baseline import BaselineInputs
from staylens.session import input_fingerprint, work_path
from staylens.sources.commit_log import CommitLog
from staylens.sources.model_input_io import read_model_input_text, write_model_input_text
from staylens.sources.tables import TABLE_SCHEMAS

# Part of every stage folder's key: raise it when a change to the code changes what a stage holds.
STAGE_VERSION = 5


def modelling_filter(df: DataFrame, settings: EvaluationSettings, hotels: list[str] | None = None) -> DataFrame:
    """Rows usable for modelling: stay in the window and a present, non-negative primary target."""
    y = F.col(settings.primary_target)
    out = df.filter(F.col("stay_date").between(F.lit(settings.stay_start), F.lit(settings.stay_end))
                    & y.isNotNull() & (y >= 0))
    if hotels:
        out = out.filter(F.col("hotel_id").isin(*hotels))
        if out.isEmpty():
            raise ValueError("no modelling row matches the requested hotels")
    return out


class Store:
    """Folder of persisted stage tables; a table already committed is read instead of rebuilt."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def table(self, name: str, build) -> DataFrame:
        log = CommitLog(self.spark, f"{self.root}/{name}")
        if log.latest() is None:
            log.write_tables({name: build()}, 0)
        return log.read_latest(name)


def run_store(spark: SparkSession, data_dir: str, tag: str, settings) -> Store:
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in TABLE_SCHEMAS]
    key = input_fingerprint(spark, paths, f"{STAGE_VERSION} {settings!r}")
    return Store(spark, work_path(spark, f"{tag}-{key}", fresh=False))


def load_model_input(spark: SparkSession, data_dir: str, settings: EvaluationSettings = EvaluationSettings(),
                     hotels: list[str] | None = None) -> DataFrame:
    """Model input written as headed text and read back with the declared schema, kept rows only."""
    store = run_store(spark, data_dir, "model-input", PanelSettings())
    path = f"{store.root}/text"
    if CommitLog(spark, path).latest() is None:
        b = BaselineInputs(spark, data_dir)
        write_model_input_text(features.model_input(b.parts().baseline_panel()), path)
    out = modelling_filter(read_model_input_text(spark, path), settings, hotels)
    if out.isEmpty():
        raise ValueError("no modelling rows")
    return out


class EvaluationRun:
    """All fold-level tables of one evaluation, persisted stage by stage."""

    def __init__(self, spark: SparkSession, rows: DataFrame, store: Store,
                 settings: EvaluationSettings = EvaluationSettings()):
        self.spark, self.settings, self.store = spark, settings, store
        s = settings
        self.rows = store.table("rows", lambda: rows)
        self.eligible = folds.eligible_hotels(self.rows, s)
        elig = self.rows.join(self.eligible.select("hotel_id"), "hotel_id", "left_semi")
        # Files of folds and predictions are far smaller than their rows in memory, so Spark would
        # take them for small enough to send whole to every task.
        self.folds = store.table("folds", lambda: folds.grouped_folds(elig, s)).hint("merge")
        self.kept = store.table("kept_folds", lambda: folds.kept_folds(self.rows, s))

    def fold_split(self) -> DataFrame:
        return folds.fold_split(self.rows, self.settings, self.kept, self.folds)

    # Lead-time mean baseline
    def baseline_predictions(self) -> DataFrame:
        return self.store.table("baseline_predictions", lambda: evaluation.lead_time_mean_predictions(
            self.rows, self.folds, self.kept, self.settings.primary_target)).hint("merge")

    # GLMs
    def competitor_selection(self) -> DataFrame:
        return self.store.table("glm_competitors", lambda: glm.select_competitors(
            self.rows, self.folds, self.kept, self.settings))

    def glm_features(self) -> DataFrame:
        return glm.glm_features(self.kept, self.competitor_selection())

    def split_columns(self) -> DataFrame:
        return self.store.table("glm_columns", lambda: glm.split_columns(self.kept, self.competitor_selection()))

    def shared_cases(self) -> DataFrame:
        return self.store.table("glm_cases", lambda: glm.shared_cases(self.rows, self.folds, self.split_columns(), self.settings))

    def complete_cases(self) -> DataFrame:
        return glm.complete_cases(self.shared_cases(), self.split_columns())

    def glm_runs(self) -> DataFrame:
        return self.store.table("glm_runs", lambda: glm.glm_runs(self.shared_cases(), self.split_columns(), self.settings))

    def dispersion(self) -> DataFrame:
        return self.store.table("glm_dispersion", lambda: glm.outer_dispersion(self.shared_cases(), self.glm_runs()))

    def penalty(self) -> DataFrame:
        return self.store.table("glm_penalty", lambda: glm.select_penalty(
            self.shared_cases(), self.glm_runs(), self.settings))

    def glm_fits(self) -> DataFrame:
        return self.store.table("glm_fits", lambda: glm.fit_glms(
            self.shared_cases(), self.glm_runs(), self.penalty(), self.dispersion()))

    def glm_predictions(self, family: str) -> DataFrame:
        return glm.glm_predictions(self.glm_fits(), family)

    def glm_inference(self) -> DataFrame:
        return glm.glm_inference(self.glm_fits(), self.glm_features())

    def glm_diagnostics(self) -> DataFrame:
        return glm.glm_diagnostics(self.glm_fits(), self.glm_runs(), self.penalty(), self.dispersion())

    # Features for tree models
    def usable_features(self) -> DataFrame:
        return self.store.table("tree_usable", lambda: trees.usable_features(self.rows, self.settings))

    # Results
    def holdout(self) -> DataFrame:
        return self.store.table("holdout", self._holdout)

    def _holdout(self) -> DataFrame:
        s = self.settings
        preds = (self.baseline_predictions().drop("seed", "fold")
                 .unionByName(self.glm_predictions("poisson"))
                 .unionByName(self.glm_predictions("negbin")))
        m = preds.groupBy("hotel_id", "split_iter", "model", "dataset_used").agg(
            F.count(F.lit(1)).alias("test_rows"), *evaluation.metric_aggregates())
        base_train = self.kept.select("hotel_id", "split_iter", F.col("train_rows").alias("_bt"))
        glm_train = self.glm_runs().select("hotel_id", "split_iter", F.col("train_rows").alias("_gt"))
        out = m.join(base_train, ["hotel_id", "split_iter"], "left").join(glm_train, ["hotel_id", "split_iter"], "left")
        train = F.when(F.col("dataset_used") == "complete_case", F.col("_gt")).otherwise(F.col("_bt"))
        own = self.rows.filter(F.col("own_price_selected_type").isNotNull()).groupBy("hotel_id").agg(
            F.min_by("own_price_selected_type", F.struct("stay_date", "decision_date")).alias("_own"))
        out = out.join(own, "hotel_id", "left")
        return out.select(
            "hotel_id", F.lit(s.split_scheme).alias("split_scheme"), (F.col("split_iter") / 100).cast("int").alias("seed"),
            (F.col("split_iter") % 100).cast("int").alias("fold"), "split_iter", "model", "dataset_used",
            F.lit(s.primary_target).alias("target"), train.cast("long").alias("train_rows"), "test_rows",
            F.coalesce(F.col("_own"), F.lit("unknown")).alias("own_price_selected_type"), *results.METRICS)

    def dataset_sizes(self) -> DataFrame:
        """Training and test rows of every split in each dataset that a model is fitted on."""
        columns = ["hotel_id", "split_iter", "dataset_used", "train_rows", "test_rows"]
        ready = folds.fold_sizes(self.rows.where(F.col("own_price_selected").isNotNull()), self.folds).where(
            F.col("train_rows") + F.col("test_rows") >= self.settings.min_hotel_rows)
        sizes = [df.withColumn("dataset_used", F.lit(d)).select(*columns) for d, df in
                 zip(trees.DATASETS, (folds.fold_sizes(self.rows, self.folds), ready))]
        cases = glm.cases_by_split(self.shared_cases()).groupBy("hotel_id", "split_iter", F.lit("complete_case").alias("dataset_used")).agg(
            F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if("is_test").alias("test_rows"))
        return sizes[0].unionByName(sizes[1]).unionByName(cases)

    def status(self) -> DataFrame:
        return self.store.table("status", lambda: run_status.run_status(
            self.rows, self.kept, self.dataset_sizes(), self.glm_features(), self.holdout(),
            run_status.fit_errors(self.glm_fits()), self.settings))

    def versus_baseline(self) -> DataFrame:
        predictions = self.glm_predictions("poisson").unionByName(self.glm_predictions("negbin"))
        return results.model_vs_baseline(predictions, self.baseline_predictions(), self.settings.split_scheme)

    def size_gates(self) -> DataFrame:
        """Hotels, splits in each dataset and inner folds of the penalty search, with their row counts
        and whether these reach the minimums."""
        s = self.settings
        passed = lambda train, test: ((F.col("train_rows") >= train) & (F.col("test_rows") >= test)).alias("passed")
        none = F.lit(None)
        hotels = self.rows.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("train_rows")).select(
            "hotel_id", F.lit("hotel").alias("gate"), none.cast("int").alias("split_iter"), none.cast("string").alias("dataset_used"),
            none.cast("string").alias("family"), none.cast("int").alias("inner_fold"), "train_rows", none.cast("long").alias("test_rows"),
            (F.col("train_rows") >= s.min_hotel_rows).alias("passed"))
        outer = self.dataset_sizes().select(
            "hotel_id", F.lit("outer_fold").alias("gate"), "split_iter", "dataset_used", none.cast("string").alias("family"),
            none.cast("int").alias("inner_fold"), "train_rows", "test_rows", passed(s.min_train, s.min_test))
        train = glm.training_cases(self.shared_cases(), self.glm_runs(), "stay_date")
        fit = ["hotel_id", "split_iter", "family"]
        dates = train.groupBy("hotel_id", "split_iter", "seed", "fold", "stay_date").agg(F.count(F.lit(1)).alias("rows"))
        inner = dates.join(glm.inner_dates(dates, s), ["hotel_id", "split_iter", "stay_date"]).groupBy(*fit, F.col("row_inner").alias("inner_fold")).agg(F.sum("rows").alias("test_rows"))
        inner = inner.withColumn("train_rows", F.sum("test_rows").over(Window.partitionBy(*fit)) - F.col("test_rows")).select(
            "hotel_id", F.lit("inner_fold").alias("gate"), "split_iter", F.lit("complete_case").alias("dataset_used"), "family", "inner_fold",
            "train_rows", "test_rows", passed(s.inner_min_train, s.inner_min_test))
        return hotels.unionByName(outer).unionByName(inner)

    def feature_audit(self) -> DataFrame:
        s = self.settings
        sel = self.competitor_selection().filter("selected")
        comps = sel.groupBy("hotel_id", "split_iter").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "token"))),
                        lambda e: F.concat(F.lit(glm.COMP_PREFIX), e["token"])).alias("_c"))
        nfeat = self.glm_features().groupBy("hotel_id", "split_iter").agg(F.count(F.lit(1)).cast("int").alias("glm_feature_count"))
        pen = self.penalty().groupBy("hotel_id", "split_iter").agg(
            F.max(F.when(F.col("family") == "poisson", F.col("alpha_selected"))).alias("poisson_alpha_selected"),
            F.max(F.when(F.col("family") == "negbin", F.col("alpha_selected"))).alias("negbin_alpha_selected"))
        disp = self.dispersion().withColumnRenamed("nb_dispersion", "negbin_dispersion")
        out = self.kept.select("hotel_id", "seed", "fold", "split_iter").join(nfeat, ["hotel_id", "split_iter"], "left")
        out = out.join(comps, ["hotel_id", "split_iter"], "left").join(pen, ["hotel_id", "split_iter"], "left")
        out = out.join(disp, ["hotel_id", "split_iter"], "left")
        comp_list = F.coalesce(F.col("_c"), F.array().cast("array<string>"))
        return out.select(
            "hotel_id", F.lit(s.split_scheme).alias("split_scheme"), "seed", "fold", "split_iter",
            F.lit(s.primary_target).alias("target_primary"), F.lit(s.secondary_target).alias("target_secondary"),
            "glm_feature_count", F.size(comp_list).cast("int").alias("glm_comp_feature_count"),
            F.array_join(comp_list, "|").alias("glm_comp_features"),
            "poisson_alpha_selected", "negbin_alpha_selected", "negbin_dispersion")


def evaluation_run(spark: SparkSession, data_dir: str, settings: EvaluationSettings = EvaluationSettings()) -> EvaluationRun:
    rows = load_model_input(spark, data_dir, settings)
    return EvaluationRun(spark, rows, run_store(spark, data_dir, "evaluation", settings), settings)


def _run(spark: SparkSession, data_dir: str) -> EvaluationRun:
    return evaluation_run(spark, data_dir)


def load_model_input_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model_input(spark, data_dir)


def grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds of every hotel's modelling rows (the evaluation itself uses those of hotels large
    enough to model)."""
    r = _run(spark, data_dir)
    return folds.grouped_folds(r.rows, r.settings)


def original_run_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folds that NumPy's seeded shuffle gives, for comparison with errors of earlier runs."""
    return folds.shuffled_folds(load_model_input(spark, data_dir))


def fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).fold_split()


def dataset_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.dataset_variants(load_model_input(spark, data_dir))


def size_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hotels, folds and fits pass the size minimums, with the counts behind each decision."""
    return _run(spark, data_dir).size_gates()


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = glm.cases_by_split(_run(spark, data_dir).shared_cases(), "stay_date", "lead_time")
    return cases.select("hotel_id", "split_iter", "stay_date", "lead_time", "is_test")


def usable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).usable_features()


def select_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).competitor_selection()


def glm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).glm_features().select("hotel_id", "split_iter", "feature")


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return trees.tree_features(_run(spark, data_dir).usable_features())


def lead_time_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).baseline_predictions().drop("seed", "fold")


def count_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_metrics(_run(spark, data_dir).baseline_predictions(), ["hotel_id", "split_iter"])


def negbin_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dispersion of every fold with complete cases to train on, also of those too small to fit."""
    train = glm.cases_by_split(_run(spark, data_dir).shared_cases(), "y").filter(~F.col("is_test"))
    return evaluation.negbin_dispersion(train, ["hotel_id", "split_iter"])


def select_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).penalty()


def poisson_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).glm_predictions("poisson")


def negbin_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).glm_predictions("negbin")


def glm_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).glm_inference()


def glm_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).glm_diagnostics()


def secondary_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    return evaluation.secondary_diagnostics(r.rows, r.folds, r.kept, r.settings)


def coefficient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    return results.coefficient_summary(r.glm_inference(), r.settings.split_scheme)


def sign_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.sign_consistency(_run(spark, data_dir).glm_inference())


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.top_coefficients(coefficient_summary(spark, data_dir))


def top_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.top_coefficients(coefficient_summary(spark, data_dir), price_only=True)


def glm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of the lead-time mean baseline and both GLMs per hotel and outer fold."""
    return scope.require_rows(_run(spark, data_dir).holdout(), "no model run completed")


def glm_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every planned fit of the baseline and the GLMs."""
    return _run(spark, data_dir).status()


def glm_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regressors, penalties and dispersion that each outer fold's GLMs used."""
    return _run(spark, data_dir).feature_audit()


def glm_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors over all hotels per outer split and model, weighted by test rows."""
    return results.portfolio_by_split(_run(spark, data_dir).holdout())


def glm_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the portfolio errors of each model across the outer splits."""
    return results.model_leaderboard(glm_portfolio(spark, data_dir))


def glm_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each GLM gains over the lead-time mean baseline on the same test rows."""
    return _run(spark, data_dir).versus_baseline()


def best_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel the GLM with the lowest mean holdout error."""
    return results.best_model(_run(spark, data_dir).holdout())
