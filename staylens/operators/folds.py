"""Grouped cross-validation folds over stay dates, and the rows each fold trains and tests on.

A stay date's rows never straddle folds. Dates are ordered per hotel and seed by the hex MD5 of
'<seed>:<ISO date>' and cut into k near-equal chunks, larger chunks first (``ntile``). The
windows are partitioned by hotel and seed and hold one row per stay date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.config import EvaluationSettings


def seed_order(seed: Column, stay: Column) -> Column:
    return F.md5(F.concat(seed.cast("string"), F.lit(":"), F.date_format(stay, "yyyy-MM-dd")))


def assign_folds(dates: DataFrame, group: list[str], seed: Column, n_splits: int) -> DataFrame:
    """Fold number 1..n_splits per distinct stay date within each ``group``; groups with fewer
    dates than folds get none. ``dates`` must hold one row per group and stay date."""
    w = Window.partitionBy(*group).orderBy(seed_order(seed, F.col("stay_date")), F.col("stay_date"))
    wn = Window.partitionBy(*group)
    out = dates.withColumn("fold", F.ntile(n_splits).over(w)).withColumn("_n", F.count(F.lit(1)).over(wn))
    return out.filter(F.col("_n") >= n_splits).drop("_n")


def grouped_folds(rows: DataFrame, settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """(hotel_id, seed, stay_date, fold, split_iter) for every seed."""
    dates = rows.select("hotel_id", "stay_date").distinct()
    dates = dates.withColumn("seed", F.explode(F.array(*[F.lit(s) for s in settings.seeds])))
    out = assign_folds(dates, ["hotel_id", "seed"], F.col("seed"), settings.n_splits)
    return out.select("hotel_id", F.col("seed").cast("int").alias("seed"), "stay_date", F.col("fold").cast("int"),
                      (F.col("seed") * 100 + F.col("fold")).cast("int").alias("split_iter"))


def shuffled_places(sizes: DataFrame) -> DataFrame:
    """For each ``seed`` and ``n`` of ``sizes``, the places 0 to n - 1 in the order of NumPy's seeded
    shuffle: columns seed, n, place and rank (from 0)."""
    def shuffle(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for seed, n in part[["seed", "n"]].itertuples(index=False):
                yield pd.DataFrame({"seed": seed, "n": n, "place": np.random.RandomState(seed).permutation(n), "rank": np.arange(n)})

    return sizes.select("seed", "n").distinct().mapInPandas(shuffle, "seed int, n int, place int, rank int")


def shuffled_folds(rows: DataFrame, settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """Folds like ``grouped_folds``, but cut from NumPy's seeded shuffle of each hotel's stay dates.

    These are the folds of scikit-learn style splits with ``RandomState(seed)``. The shuffle depends
    on the number of dates alone, so it runs once for each seed and number, not for each hotel.
    """
    dates = rows.select("hotel_id", "stay_date").distinct()
    hotel = Window.partitionBy("hotel_id")
    placed = dates.select("*", (F.row_number().over(hotel.orderBy("stay_date")) - 1).alias("place"), F.count(F.lit(1)).over(hotel).cast("int").alias("n"))
    placed = placed.filter(F.col("n") >= settings.n_splits).withColumn("seed", F.explode(F.array(*[F.lit(s) for s in settings.seeds])))
    ranked = placed.join(shuffled_places(placed.select("seed", "n")), ["seed", "n", "place"])
    # Of n dates, the first n % k folds hold one more than the others.
    small = F.floor(F.col("n") / settings.n_splits)
    large = F.col("n") % settings.n_splits
    fold = F.when(F.col("rank") < large * (small + 1), F.floor(F.col("rank") / (small + 1))).otherwise(
        large + F.floor((F.col("rank") - large * (small + 1)) / small)) + 1
    return ranked.select("hotel_id", "seed", "stay_date", fold.cast("int").alias("fold"), (F.col("seed") * 100 + fold).cast("int").alias("split_iter"))


def eligible_hotels(rows: DataFrame, settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """Hotels with at least min_train + min_test modelling rows."""
    n = rows.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("hotel_rows"))
    return n.filter(F.col("hotel_rows") >= settings.min_hotel_rows)


def fold_sizes(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """Train and test row counts of every (hotel, seed, fold) without expanding rows per fold:
    test = rows of the fold's dates, train = the hotel's rows minus those."""
    per_date = rows.groupBy("hotel_id", "stay_date").agg(F.count(F.lit(1)).alias("_r"))
    test = folds.join(per_date, ["hotel_id", "stay_date"]).groupBy("hotel_id", "seed", "fold", "split_iter").agg(
        F.sum("_r").alias("test_rows"))
    total = per_date.groupBy("hotel_id").agg(F.sum("_r").alias("_total"))
    out = test.join(total, "hotel_id")
    return out.select("hotel_id", "seed", "fold", "split_iter", (F.col("_total") - F.col("test_rows")).alias("train_rows"),
                      "test_rows")


def kept_folds(rows: DataFrame, settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """Outer folds of eligible hotels that pass the train and test minimums (not renumbered)."""
    elig = rows.join(eligible_hotels(rows, settings).select("hotel_id"), "hotel_id", "left_semi")
    folds = grouped_folds(elig, settings)
    sizes = fold_sizes(elig, folds)
    return sizes.filter((F.col("train_rows") >= settings.min_train) & (F.col("test_rows") >= settings.min_test))


def fold_split(rows: DataFrame, settings: EvaluationSettings = EvaluationSettings(), kept: DataFrame | None = None,
               folds: DataFrame | None = None) -> DataFrame:
    """One row per kept fold and modelling row of the hotel, with ``is_test``.

    Each row meets its own fold per seed (an equi-join on hotel, seed and stay date), then is
    repeated for the hotel's kept folds of that seed: test for its own fold, train otherwise.
    """
    kept = kept if kept is not None else kept_folds(rows, settings)
    folds = folds if folds is not None else grouped_folds(rows.join(kept.select("hotel_id").distinct(), "hotel_id", "left_semi"), settings)
    own_fold = rows.select("hotel_id", "stay_date", "lead_time").join(
        folds.select("hotel_id", "seed", "stay_date", F.col("fold").alias("_own")), ["hotel_id", "stay_date"])
    out = own_fold.join(kept.select("hotel_id", "seed", "fold", "split_iter"), ["hotel_id", "seed"])
    return out.select("hotel_id", "seed", "fold", "split_iter", "stay_date", "lead_time",
                      (F.col("fold") == F.col("_own")).alias("is_test"))


def dataset_variants(rows: DataFrame) -> DataFrame:
    """Every row is 'full_input'; rows with an own price are also 'model_ready'."""
    names = F.when(F.col("own_price_selected").isNotNull(), F.array(F.lit("full_input"), F.lit("model_ready"))).otherwise(
        F.array(F.lit("full_input")))
    return rows.select("hotel_id", "stay_date", "lead_time", F.explode(names).alias("dataset_used"))
