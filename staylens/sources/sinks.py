"""Writers of job outputs: one table for all hotels, and per-hotel partitions.

Every output folder is a committed table (see ``commit_log``): a run writes a fresh snapshot and
commits it, and readers resolve the newest committed snapshot. A rerun therefore replaces the
output as a whole without deleting or overwriting files in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.commit_log import CommitLog


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                sort_by: list[str] | None = None) -> str:
    """Commit ``df`` as the new content of the table at ``path``; returns the snapshot folder.

    ``sort_by`` orders rows within each written file (no global sort, so no extra shuffle).
    """
    if partition_by:
        df = df.repartition(*partition_by)  # one file for each value, not one for each task and value
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    log = CommitLog(df.sparkSession, path)
    tag = log.begin(len(log.commit_names()))
    data = f"{log.root}/data/{tag}/table"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"').option(
            "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(data)
    log.commit(tag, len(log.commit_names()), {"table": data}, format=fmt)
    return data


def current_snapshot(spark: SparkSession, path: str) -> str:
    """The data folder of the newest committed snapshot at ``path`` (``path`` itself when it is a
    plain folder of files)."""
    log = CommitLog(spark, path)
    latest = log.latest()
    return latest["paths"]["table"] if latest else path


def read_table_output(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    data = current_snapshot(spark, path)
    reader = spark.read if like is None else spark.read.schema(like.schema)
    df = reader.parquet(data)
    return df if like is None else df.select(*like.columns)


def read_back(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a written snapshot folder with the schema of ``like`` and its column order."""
    return spark.read.schema(like.schema).format(fmt).load(path).select(*like.columns)


PANEL_ORDER = ["hotel_id", "stay_date", "decision_date"]


def write_combined_and_per_hotel(df: DataFrame, root: str, name: str,
                                 sort_by: list[str] | None = None) -> dict[str, str]:
    """Commit ``df`` once for all hotels and once partitioned by ``hotel_id``; rows of each file
    are ordered by ``sort_by`` (hotel, stay and decision date by default, when present)."""
    order = sort_by if sort_by is not None else [c for c in PANEL_ORDER if c in df.columns]
    combined = write_table(df, f"{root}/{name}/all_hotels", sort_by=order)
    # The stored table is read again, so the plan behind ``df`` runs once.
    per_hotel = write_table(read_back(df.sparkSession, combined, df), f"{root}/{name}/by_hotel", partition_by=["hotel_id"], sort_by=order)
    return {"all_hotels": combined, "by_hotel": per_hotel}
