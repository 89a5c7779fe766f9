"""Features that tree models can use: which candidates vary over each hotel's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.config import EvaluationSettings

DATASETS = ["full_input", "model_ready"]
# Candidate features in order; competitor features follow per token, missing flags last.
BASE_CANDIDATES = ["log_own_price_selected", "dba", "dba_norm_7", "sin_woy", "cos_woy", "sin_month", "cos_month",
                   "sin_dow", "cos_dow", "comp_count_available"]
LOG_COMP_PREFIX = "log_comp_price_raw__"
FLAG_OWN = "own_price_selected_missing"


def comp_flag_name(token: Column) -> Column:
    return F.concat(F.lit("comp_price_raw__"), token, F.lit("_missing"))


def usable_features(rows: DataFrame, settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """Candidates per (hotel, dataset, with_flags) and whether they vary over the dataset's rows.

    Both datasets exist only for hotels where they reach the minimum size, and competitor candidates
    only for tokens with a non-NULL log price in the dataset. The lowest and highest value of each
    candidate tell whether it varies, so rows aren't copied per dataset or feature.
    """
    within = {"full_input": F.lit(True), "model_ready": F.col("_ready")}
    varies = lambda value, rows: F.coalesce(F.min(F.when(rows, value)) < F.max(F.when(rows, value)), F.lit(False))
    r = rows.withColumn("_ready", F.col("own_price_selected").isNotNull())
    hotels = r.groupBy("hotel_id").agg(*[
        F.struct(F.count_if(held).alias("rows"), *[varies(F.col(c), held).alias(c) for c in [*BASE_CANDIDATES, FLAG_OWN]]).alias(name)
        for name, held in within.items()])
    large = F.filter(F.array(*[F.struct(F.lit(d).alias("dataset_used"), F.col(d).alias("found")) for d in DATASETS]),
                     lambda d: d["found"]["rows"] >= settings.min_hotel_rows)
    datasets = hotels.select("hotel_id", F.inline(large))
    base = datasets.select("hotel_id", "dataset_used", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"found.{c}").alias("usable"), F.lit(c == FLAG_OWN).alias("flag"))
        for c in [*BASE_CANDIDATES, FLAG_OWN]])))

    def by_token(prices: str, value: Column, name: str) -> DataFrame:
        cells = r.select("hotel_id", "_ready", F.explode(prices).alias("token", "price")).groupBy("hotel_id", "token").agg(*[
            F.struct(F.count(F.when(held, F.col("price"))).alias("prices"), varies(value, held).alias("usable")).alias(d) for d, held in within.items()])
        return cells.select("hotel_id", "token", F.inline(F.array(*[
            F.struct(F.lit(d).alias("dataset_used"), F.col(f"{d}.prices").alias(f"{name}_prices"), F.col(f"{d}.usable").alias(name)) for d in DATASETS])))

    key = ["hotel_id", "dataset_used", "token"]
    logs = by_token("log_comp_price_raw", F.col("price"), "log").where("log_prices > 0").join(datasets.select("hotel_id", "dataset_used"), ["hotel_id", "dataset_used"], "left_semi")
    both = logs.join(by_token("comp_price_raw", F.col("price").isNull(), "missing"), key, "left")
    comp = both.select("hotel_id", "dataset_used", F.inline(F.array(
        F.struct(F.concat(F.lit(LOG_COMP_PREFIX), "token").alias("feature"), F.col("log").alias("usable"), F.lit(False).alias("flag")),
        F.struct(comp_flag_name(F.col("token")).alias("feature"), F.col("missing").alias("usable"), F.lit(True).alias("flag"))))).where("usable IS NOT NULL")
    with_flags = F.when(F.col("flag"), F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))
    return base.unionByName(comp).select("hotel_id", "dataset_used", F.explode(with_flags).alias("with_flags"), "feature", "usable")


def tree_features(usable: DataFrame) -> DataFrame:
    return usable.filter("usable").select("hotel_id", "dataset_used", "with_flags", "feature")
