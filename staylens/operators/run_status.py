"""What became of every planned model fit: completed, skipped and why, or failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import EvaluationSettings
from staylens.operators import evaluation, glm

#: The models of an evaluation with the dataset that each is fitted on.
FITS = [(evaluation.BASELINE_MODEL, "full_input"), *[(m, "complete_case") for m in glm.MODELS.values()]]
SPLIT = ["hotel_id", "split_iter"]


def fit_errors(glm_fits: DataFrame) -> DataFrame:
    """The error messages of failed fits by hotel, split, model and dataset."""
    family = F.when(F.col("family") == "poisson", glm.MODELS["poisson"]).otherwise(glm.MODELS["negbin"])
    return glm_fits.where("kind = 'error'").select(*SPLIT, family.alias("model"), F.lit("complete_case").alias("dataset_used"), "error")


def run_status(rows: DataFrame, kept: DataFrame, sizes: DataFrame, glm_features: DataFrame,
               completed: DataFrame, errors: DataFrame, settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """One row per hotel, split and fit, with the first reason for which the fit was skipped.

    ``sizes`` holds the training and test rows of each split and dataset; an absent one has none.
    """
    splits = F.array(*[F.lit(seed * 100 + fold) for seed in settings.seeds for fold in range(1, settings.n_splits + 1)])
    fits = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(d).alias("dataset_used")) for m, d in FITS])
    hotels = rows.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("hotel_rows"))
    plan = hotels.withColumn("split_iter", F.explode(splits)).withColumn("fit", F.explode(fits)).select(*SPLIT, "hotel_rows", "fit.*")
    regressors = glm_features.groupBy(*SPLIT).agg(F.count(F.lit(1)).alias("regressors"))
    fit = [*SPLIT, "model", "dataset_used"]
    known = (plan.join(kept.select(*SPLIT, F.lit(True).alias("kept")), SPLIT, "left")
             .join(sizes.select(*SPLIT, "dataset_used", "train_rows", "test_rows"), [*SPLIT, "dataset_used"], "left")
             .join(regressors, SPLIT, "left")
             .join(completed.select(*fit, F.lit(True).alias("done")), fit, "left").join(errors, fit, "left"))
    count = lambda name: F.coalesce(name, F.lit(0))
    few = (F.col("dataset_used") == "complete_case") & (count("regressors") < settings.min_glm_features)
    skipped = (F.when(F.col("hotel_rows") < settings.min_hotel_rows, "hotel_rows").when(F.col("kept").isNull(), "fold_rows")
               .when((count("train_rows") < settings.min_train) | (count("test_rows") < settings.min_test), "dataset_rows").when(few, "features"))
    status = F.when(skipped.isNotNull(), "skipped").when(F.col("done"), "completed").otherwise("failed")
    return known.withColumn("status", status).select(
        *fit, "status", F.when(F.col("status") == "failed", "fit_error").otherwise(skipped).alias("reason"),
        F.when(F.col("status") == "failed", F.col("error")).alias("error"))
