"""Declared schemas of the source tables and their readers.

Each table is read with only its declared columns, cast to the declared types. Casts that
match the file's types vanish in the optimised plan, so filters and column pruning still reach
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "hotels": T.StructType([
        T.StructField("global_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("hotel_settings", T.StringType()),
    ]),
    "reservations": T.StructType([
        T.StructField("hotel_id", T.StringType()),
        T.StructField("reservation_id", T.StringType()),
        T.StructField("stay_date", T.DateType()),
        T.StructField("booked_at", T.TimestampNTZType()),
        T.StructField("number_of_rooms", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("canceled_at", T.TimestampNTZType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("pms_updated_at", T.TimestampNTZType()),
    ]),
    "rate_amounts": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("hotel_id", T.StringType()),
        T.StructField("room_type_id", T.LongType()),
        T.StructField("stay_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
    ]),
    "ota_rates": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("hotel_id", T.StringType()),
        T.StructField("stay_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("room_category", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]),
    "inventories": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("hotel_id", T.StringType()),
        T.StructField("room_type_id", T.LongType()),
        T.StructField("stay_date", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("total_qty", T.IntegerType()),
        T.StructField("definitive_sold", T.IntegerType()),
        T.StructField("definitive_availability", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns with their declared types; absent columns become NULL."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<base_dir>/<name>.parquet`` (a file or a folder).

    The declared schema is given to the reader, so planning does not read file footers to infer
    one; columns a file lacks come back as NULL.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return conform(spark.read.schema(TABLE_SCHEMAS[name]).parquet(path), TABLE_SCHEMAS[name])


class Sources:
    """The five source tables of one run, each opened on first use."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = open_table

    @cached_property
    def hotels(self) -> DataFrame:
        return self._open("hotels")

    @cached_property
    def reservations(self) -> DataFrame:
        return self._open("reservations")

    @cached_property
    def rate_amounts(self) -> DataFrame:
        return self._open("rate_amounts")

    @cached_property
    def ota_rates(self) -> DataFrame:
        return self._open("ota_rates")

    @cached_property
    def inventories(self) -> DataFrame:
        return self._open("inventories")


def read_sources(spark: SparkSession, base_dir: str) -> Sources:
    """The source tables of one folder; a job needs only the files of the tables it reads."""
    return Sources(lambda name: read_table(spark, base_dir, name))


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Sources from DataFrames read any other way (JDBC with partition bounds, CSV, a lakehouse
    table...), each conformed to the declared schema; absent columns become NULL."""
    return Sources(lambda name: conform(frames[name], TABLE_SCHEMAS[name]))
