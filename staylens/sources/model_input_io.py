"""Model input as headed text files: written by the baseline job, read by the model job.

Maps (competitor prices per token) travel as JSON text columns. On reading, every column is
taken as text and converted with a declared schema: dates that do not parse become NULL, and
numeric columns turn junk, NaN and infinities into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAP_TYPE = T.MapType(T.StringType(), T.DoubleType())

MODEL_INPUT_SCHEMA = T.StructType([
    T.StructField("hotel_id", T.StringType()),
    T.StructField("stay_date", T.DateType()),
    T.StructField("decision_date", T.DateType()),
    T.StructField("lead_time", T.IntegerType()),
    T.StructField("dba", T.IntegerType()),
    T.StructField("dba_norm_7", T.DoubleType()),
    *[T.StructField(f"dba_{k}", T.IntegerType()) for k in range(1, 8)],
    T.StructField("stay_dow", T.IntegerType()),
    T.StructField("stay_month", T.IntegerType()),
    *[T.StructField(n, T.DoubleType()) for n in ("sin_woy", "cos_woy", "sin_month", "cos_month", "sin_dow", "cos_dow")],
    T.StructField("total_rooms", T.LongType()),
    T.StructField("own_price_selected", T.DoubleType()),
    T.StructField("own_price_selected_type", T.StringType()),
    T.StructField("own_price_selection_reason", T.StringType()),
    T.StructField("own_price_selected_missing", T.IntegerType()),
    T.StructField("log_own_price_selected", T.DoubleType()),
    T.StructField("comp_count_available", T.IntegerType()),
    T.StructField("comp_price_raw", MAP_TYPE),
    T.StructField("log_comp_price_raw", MAP_TYPE),
    T.StructField("target_gross_rooms_pickup", T.DoubleType()),
    T.StructField("target_gross_bookings", T.DoubleType()),
])

PRIMARY_TARGET = "target_gross_rooms_pickup"
SECONDARY_TARGET = "target_gross_bookings"


def write_model_input_text(df: DataFrame, path: str) -> str:
    """Commit model rows as headed CSV (quotes escaped by doubling) at ``path``; map columns as
    JSON text. Returns the snapshot folder."""
    from staylens.sources.sinks import write_table

    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)
            for f in df.schema.fields]
    return write_table(df.select(*cols), path, fmt="csv")


def _finite(c):
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def _convert(name: str, dtype: T.DataType):
    raw = F.col(f"`{name}`")
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.DateType):
        return raw.try_cast("date")
    if isinstance(dtype, T.MapType):
        parsed = F.from_json(raw, MAP_TYPE)
        return F.transform_values(parsed, lambda k, v: _finite(v))
    number = _finite(raw.try_cast("double"))
    return number.try_cast(dtype.simpleString())


def read_model_input_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headed model-input text with the declared schema (a committed table or a folder of
    CSV files).

    A missing primary-target column is an error; a missing secondary target becomes NULL.
    """
    from staylens.sources.sinks import current_snapshot

    raw = spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"').csv(
        current_snapshot(spark, path))
    present = set(raw.columns)
    if PRIMARY_TARGET not in present:
        raise ValueError(f"model input lacks the column {PRIMARY_TARGET}")
    cols = []
    for f in MODEL_INPUT_SCHEMA.fields:
        if f.name in present:
            cols.append(_convert(f.name, f.dataType).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
