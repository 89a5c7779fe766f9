"""Aggregations over model results: portfolio errors, leaderboards, summaries and top-k lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.evaluation import BASELINE_MODEL, metric_aggregates

METRICS = ["mae", "rmse", "poisson_deviance", "wape", "bias"]
PRICE_FEATURE = "log_own_price_selected"
COMP_PRICE_PREFIX = "log_comp_price_raw__"


def is_price_feature(col: Column) -> Column:
    return (col == PRICE_FEATURE) | col.startswith(COMP_PRICE_PREFIX)


def sd0(col: str) -> Column:
    """Sample standard deviation, 0 when undefined."""
    return F.coalesce(F.stddev_samp(col), F.lit(0.0))


def portfolio_by_split(holdout: DataFrame) -> DataFrame:
    """Metrics weighted by test rows per split, model and dataset; a NULL metric adds 0 but keeps
    its weight."""
    total = F.sum("test_rows")
    aggs = [F.first("seed").alias("seed"), F.first("fold").alias("fold"),
            F.countDistinct("hotel_id").alias("hotels_count"), total.alias("total_test_rows")]
    aggs += [(F.coalesce(F.sum(F.col(m) * F.col("test_rows")), F.lit(0.0)) / total).alias(f"weighted_{m}")
             for m in METRICS]
    out = holdout.groupBy("split_scheme", "split_iter", "model", "dataset_used").agg(*aggs)
    return out.select("split_scheme", "split_iter", "seed", "fold", "model", "dataset_used", "hotels_count",
                      "total_test_rows", *[f"weighted_{m}" for m in METRICS])


def model_leaderboard(by_split: DataFrame) -> DataFrame:
    aggs = [F.countDistinct("split_iter").cast("int").alias("iters"),
            F.bround(F.avg("hotels_count"), 0).cast("int").alias("hotels_count"),
            F.bround(F.avg("total_test_rows"), 0).cast("long").alias("total_test_rows")]
    for m in METRICS:
        aggs += [F.avg(f"weighted_{m}").alias(f"weighted_{m}"), sd0(f"weighted_{m}").alias(f"weighted_{m}_sd")]
    return by_split.groupBy("split_scheme", "model", "dataset_used").agg(*aggs)


def model_vs_baseline(predictions: DataFrame, baseline: DataFrame, split_scheme: str) -> DataFrame:
    """Each model's errors next to those of the lead-time mean baseline on the same test rows.

    ``predictions`` and ``baseline`` hold hotel_id, split_iter, stay_date, lead_time, y and pred;
    improvements are positive where the model is better.
    """
    key = ["hotel_id", "split_iter", "stay_date", "lead_time"]
    both = predictions.join(baseline.select(*key, F.col("pred").alias("baseline_pred")), key)
    errors = lambda name: F.struct(*[c.alias(m) for c, m in zip(metric_aggregates(pred=F.col(name)), METRICS)])
    out = both.groupBy("hotel_id", "split_iter", "model", "dataset_used").agg(
        F.count(F.lit(1)).alias("test_rows"), errors("pred").alias("own"), errors("baseline_pred").alias("base"))
    compared = ["mae", "rmse", "poisson_deviance", "wape"]
    return out.select("hotel_id", F.lit(split_scheme).alias("split_scheme"), "split_iter", "model", "dataset_used", "test_rows", "own.*",
                      *[F.col(f"base.{m}").alias(f"baseline_{m}") for m in compared],
                      *[(F.col(f"base.{m}") - F.col(f"own.{m}")).alias(f"{m}_improvement") for m in compared])


def best_model(holdout: DataFrame) -> DataFrame:
    rows = holdout.filter(F.col("model") != BASELINE_MODEL)
    agg = rows.groupBy("split_scheme", "hotel_id", "model", "dataset_used").agg(
        F.countDistinct("split_iter").cast("int").alias("iters"),
        *[F.avg(m).alias(m) for m in METRICS], sd0("mae").alias("mae_sd"),
        F.bround(F.avg("train_rows"), 0).cast("long").alias("train_rows"),
        F.bround(F.avg("test_rows"), 0).cast("long").alias("test_rows"))
    w = Window.partitionBy("split_scheme", "hotel_id").orderBy(F.col("mae").asc_nulls_last(), "model", "dataset_used")
    return agg.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r").select(
        "split_scheme", "hotel_id", "model", "dataset_used", "iters", *METRICS, "mae_sd", "train_rows", "test_rows")


def sign_consistency_expr(beta: Column) -> Column:
    """Share of the majority sign among non-zero, non-NULL coefficients; NULL if none."""
    pos = F.count_if(beta > 0)
    neg = F.count_if(beta < 0)
    return F.when(pos + neg > 0, F.greatest(pos, neg) / (pos + neg))


def coefficient_summary(inference: DataFrame, split_scheme: str) -> DataFrame:
    out = inference.withColumn("split_scheme", F.lit(split_scheme)).groupBy(
        "hotel_id", "split_scheme", "model", "term").agg(
        F.avg("beta").alias("beta_mean"), sd0("beta").alias("beta_sd"),
        F.avg("pvalue").alias("pvalue_mean"), F.median("pvalue").alias("pvalue_median"),
        F.avg("ci_low").alias("ci_low_mean"), F.avg("ci_high").alias("ci_high_mean"),
        F.count(F.lit(1)).alias("folds"), sign_consistency_expr(F.col("beta")).alias("sign_consistency"))
    return out.select("*", F.col("beta_mean").alias("beta"), F.col("pvalue_mean").alias("pvalue"),
                      F.col("ci_low_mean").alias("ci_low"), F.col("ci_high_mean").alias("ci_high"))


def sign_consistency(inference: DataFrame) -> DataFrame:
    return inference.groupBy("hotel_id", "model", "term").agg(sign_consistency_expr(F.col("beta")).alias("sign_consistency"))


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int = 10) -> DataFrame:
    """Rank rows within ``group`` and keep ranks 1..k (a per-group limit, not a global sort)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_coefficients(summary: DataFrame, price_only: bool = False, k: int = 10) -> DataFrame:
    s = summary.filter(is_price_feature(F.col("term"))) if price_only else summary
    return top_k(s, ["hotel_id", "model"], [F.abs(F.col("beta_mean")).desc_nulls_last(), F.col("term")], k)
