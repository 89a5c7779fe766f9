"""Validation of the raw source tables against the rules the jobs apply.

Every row gets the first rule it breaks, or 'valid'. Failing rows are quarantined with their
table name and reason; valid rows pass on unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.tables import TABLE_SCHEMAS, Sources

VALID = "valid"


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(VALID))


def _quote_rules() -> list[tuple[str, Column]]:
    return [
        ("no_stay_date", F.col("stay_date").isNull()),
        ("no_created_at", F.col("created_at").isNull()),
        ("no_price", F.col("price").isNull()),
        ("non_positive_price", F.col("price") <= 0),
        ("inverted_interval", F.to_date("updated_at") < F.to_date("created_at")),
    ]


RULES = {
    "reservations": lambda: [("no_booked_at", F.col("booked_at").isNull()), ("no_stay_date", F.col("stay_date").isNull())],
    "rate_amounts": _quote_rules,
    "ota_rates": _quote_rules,
    "inventories": lambda: [("inactive", ~F.coalesce(F.col("is_active"), F.lit(False))),
                            ("no_rooms", F.col("total_qty").isNull() | (F.col("total_qty") <= 0))],
}


def with_reason(df: DataFrame, table: str) -> DataFrame:
    """``df`` with a ``reason`` column: the first broken rule or 'valid'."""
    return df.withColumn("reason", _first_failure(RULES[table]()))


def write_checked(src: Sources, root: str) -> DataFrame:
    """Write every source table to ``root``/<table> with a folder for each reason, and count the rows of each.

    Each table is scanned once: counts come from what was written. The folders of all reasons but
    'valid' are the quarantine.
    """
    spark, counts = src.hotels.sparkSession, []
    for name in RULES:
        with_reason(getattr(src, name), name).write.partitionBy("reason").parquet(f"{root}/{name}")
        counts.append(_checked(spark, root, name).groupBy(F.lit(name).alias("table_name"), "reason").agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)


def _checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(T.StructType([*TABLE_SCHEMAS[name].fields, T.StructField("reason", T.StringType())])).parquet(f"{root}/{name}")


def quarantined(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The failing rows of one table below ``root``, with its name and their reason."""
    return _checked(spark, root, name).where(F.col("reason") != VALID).withColumn("table_name", F.lit(name))


def valid_sources(src: Sources, root: str) -> Sources:
    """The sources with only the valid rows written below ``root``; hotels are not checked."""
    return Sources(lambda name: src.hotels if name == "hotels" else _checked(src.hotels.sparkSession, root, name).where(F.col("reason") == VALID).drop("reason"))
