"""Holdout scoring in Spark: the lead-time mean baseline, error metrics and fold diagnostics.

Training statistics of a fold are the hotel's totals minus the statistics of the fold's own
dates, so no training row is copied once per fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.config import EvaluationSettings

from staylens.functions.glm_fit import PRED_FLOOR

BASELINE_MODEL = "Baseline_DBA_Mean"


def rows_with_folds(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """Modelling rows with their own fold per seed (one copy per seed)."""
    return rows.join(folds.select("hotel_id", "seed", "stay_date", F.col("fold").alias("row_fold")),
                     ["hotel_id", "stay_date"])


def _train_stats(per_fold: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """For each kept fold, training sums = totals over all folds minus the fold's own sums."""
    totals = per_fold.groupBy(*keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    out = per_fold.join(totals, keys)
    return out.select(*keys, F.col("row_fold").alias("fold"),
                      *[(F.col(f"_t_{c}") - F.col(c)).alias(f"train_{c}") for c in sums])


def lead_time_mean_predictions(rows: DataFrame, folds: DataFrame, kept: DataFrame, target: str) -> DataFrame:
    """Baseline predictions for every test row with a target: training mean at its dba, else the
    training mean, else 0."""
    r = rows_with_folds(rows.filter(F.col(target).isNotNull()), folds)
    y = F.col(target)
    by_dba = r.groupBy("hotel_id", "seed", "row_fold", "dba").agg(F.sum(y).alias("s"), F.count(F.lit(1)).alias("n"))
    # Folds without a row at some dba still need the totals of that dba, so densify per fold.
    fold_ids = r.select("hotel_id", "seed", "row_fold").distinct()
    dbas = r.select("hotel_id", "seed", "dba").distinct()
    grid = fold_ids.join(dbas, ["hotel_id", "seed"])
    by_dba = grid.join(by_dba, ["hotel_id", "seed", "row_fold", "dba"], "left").fillna(0, ["s", "n"])
    dba_train = _train_stats(by_dba, ["hotel_id", "seed", "dba"], ["s", "n"])
    all_train = _train_stats(
        by_dba.groupBy("hotel_id", "seed", "row_fold").agg(F.sum("s").alias("s"), F.sum("n").alias("n")),
        ["hotel_id", "seed"], ["s", "n"]).withColumnRenamed("train_s", "all_s").withColumnRenamed("train_n", "all_n")
    test = r.join(kept.select("hotel_id", "seed", "fold", "split_iter"),
                  (r.hotel_id == kept.hotel_id) & (r.seed == kept.seed) & (r.row_fold == kept.fold))
    test = test.select(r.hotel_id, r.seed, F.col("fold"), "split_iter", "stay_date", "lead_time", "dba", y.alias("y"))
    test = test.join(dba_train, ["hotel_id", "seed", "fold", "dba"], "left").join(all_train, ["hotel_id", "seed", "fold"], "left")
    pred = F.coalesce(
        F.when(F.col("train_n") > 0, F.col("train_s") / F.col("train_n")),
        F.when(F.col("all_n") > 0, F.col("all_s") / F.col("all_n")),
        F.lit(0.0))
    return test.select("hotel_id", "seed", "fold", "split_iter", "stay_date", "lead_time",
                       F.lit(BASELINE_MODEL).alias("model"), F.lit("full_input").alias("dataset_used"),
                       F.col("y").cast("double").alias("y"), pred.cast("double").alias("pred"))


def unit_poisson_deviance(y: Column, p: Column) -> Column:
    return F.lit(2.0) * (F.when(y > 0, y * F.log(y / p)).otherwise(F.lit(0.0)) - (y - p))


def metric_aggregates(y: Column | None = None, pred: Column | None = None) -> list[Column]:
    """mae, rmse, poisson_deviance, wape and bias of floored predictions."""
    y = F.col("y") if y is None else y
    pred = F.col("pred") if pred is None else pred
    p = F.greatest(pred, F.lit(PRED_FLOOR))
    err = F.abs(y - p)
    return [
        F.avg(err).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.avg(unit_poisson_deviance(y, p)).alias("poisson_deviance"),
        F.when(F.sum(y) > 0, F.sum(err) / F.sum(y)).alias("wape"),
        F.avg(p - y).alias("bias"),
    ]


def count_metrics(predictions: DataFrame, keys: list[str]) -> DataFrame:
    return predictions.groupBy(*keys).agg(*metric_aggregates())


def negbin_dispersion(train_targets: DataFrame, keys: list[str], y: str = "y") -> DataFrame:
    """(sample variance - mean) / max(mean^2, 1e-9), clipped to [1e-6, 10]; 1 if n < 2 or mean <= 0."""
    agg = train_targets.groupBy(*keys).agg(F.count(F.col(y)).alias("_n"), F.avg(y).alias("_m"), F.var_samp(y).alias("_v"))
    m, v, n = F.col("_m"), F.col("_v"), F.col("_n")
    raw = (v - m) / F.greatest(m * m, F.lit(1e-9))
    disp = F.when((n < 2) | (m <= 0), F.lit(1.0)).otherwise(F.least(F.greatest(raw, F.lit(1e-6)), F.lit(10.0)))
    return agg.select(*keys, disp.alias("nb_dispersion"))


def secondary_diagnostics(rows: DataFrame, folds: DataFrame, kept: DataFrame,
                          settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """Per kept fold: row counts and target means (first shape), and the baseline scored on the
    secondary target when enough rows carry it (second shape)."""
    p, s = settings.primary_target, settings.secondary_target
    r = rows_with_folds(rows, folds)
    per_fold = r.groupBy("hotel_id", "seed", "row_fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("sp"), F.count(p).alias("np"),
        F.sum(s).alias("ss"), F.count(s).alias("ns"))
    per_fold = per_fold.fillna(0.0, ["sp", "ss"])
    train = _train_stats(per_fold, ["hotel_id", "seed"], ["n", "sp", "np", "ss", "ns"])
    test = per_fold.withColumnRenamed("row_fold", "fold")
    joined = kept.select("hotel_id", "seed", "fold", "split_iter").join(train, ["hotel_id", "seed", "fold"]).join(
        test, ["hotel_id", "seed", "fold"])

    def mean(total, count):
        return F.when(F.col(count) > 0, F.col(total) / F.col(count))

    first = joined.select(
        "hotel_id", F.lit(settings.split_scheme).alias("split_scheme"), "seed", "fold", "split_iter",
        F.lit(None).cast("string").alias("secondary_model"),
        F.col("train_n").alias("train_rows"), F.col("n").alias("test_rows"),
        mean("train_sp", "train_np").alias("train_primary_mean"), mean("sp", "np").alias("test_primary_mean"),
        mean("train_ss", "train_ns").alias("train_secondary_mean"), mean("ss", "ns").alias("test_secondary_mean"))
    enough = joined.filter((F.col("train_ns") >= settings.min_train) & (F.col("ns") >= settings.min_test)).select(
        "hotel_id", "seed", "fold", "split_iter")
    preds = lead_time_mean_predictions(rows, folds, enough, s)
    m = preds.groupBy("hotel_id", "seed", "fold", "split_iter").agg(*metric_aggregates())
    second = m.select(
        "hotel_id", F.lit(settings.split_scheme).alias("split_scheme"), "seed", "fold", "split_iter",
        F.lit(BASELINE_MODEL).alias("secondary_model"),
        F.col("mae").alias("secondary_mae"), F.col("wape").alias("secondary_wape"),
        F.col("bias").alias("secondary_bias"), F.col("poisson_deviance").alias("secondary_poisson_deviance"),
        F.lit(s).alias("secondary_target"))
    out = first.unionByName(second, allowMissingColumns=True)
    return out.select("hotel_id", "split_scheme", "seed", "fold", "split_iter", "secondary_model", "train_rows",
                      "test_rows", "train_primary_mean", "test_primary_mean", "train_secondary_mean",
                      "test_secondary_mean", "secondary_target", "secondary_mae", "secondary_wape",
                      "secondary_bias", "secondary_poisson_deviance")
