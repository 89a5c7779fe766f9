"""Shards of bounded size by extendible hashing.

A document's shard is named by the first bits of its hash. Only a bucket over the byte limit is
split on another bit, so shards have names of different lengths. The directory stays a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.corpus import read_corpus
from staylens.session import materialize

SHARD_BYTES = 64_000_000
NAME_BITS = 62


def _split_cells(cells: DataFrame, limit: int, width: int) -> DataFrame:
    """The shard of each cell (parent, cell): bits, shard (their value) and shard_bytes."""
    prefix = F.expr(f"shiftright(cell, {width} - bits)").alias("shard")
    levels = cells.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(width))))
    buckets = materialize(levels.groupBy("parent", "bits", prefix).agg(F.sum("bytes").alias("shard_bytes")), "hash-buckets")
    # A bucket over the limit gives way to its two halves; what then fits is a shard.
    split = buckets.where((F.col("shard_bytes") > limit) & (F.col("bits") < width)).select(
        "parent", (F.col("bits") + 1).alias("bits"), F.explode(F.array(F.col("shard") * 2, F.col("shard") * 2 + 1)).alias("shard"))
    whole = buckets.where((F.col("shard_bytes") <= limit) | (F.col("bits") == width))
    shards = materialize(whole.where("bits = 0").unionByName(whole.join(split, ["parent", "bits", "shard"], "left_semi")), "shards")
    # Cells look for their shard only at the few depths that shards have.
    depths = [r.bits for r in shards.select("bits").distinct().collect()]
    tried = cells.select("parent", "cell", F.explode(F.array(*map(F.lit, depths)) if depths else F.array().cast("array<int>")).alias("bits"))
    return tried.select("parent", "cell", "bits", prefix).join(shards, ["parent", "bits", "shard"])


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, step: int = 24) -> DataFrame:
    """One row per document: doc_id, bytes, shard_bits, shard (the value of these bits) and shard_bytes.

    Missing texts have 0 bytes. A shard exceeds ``limit`` only if a single text does. The first
    ``step`` bits come from the id and the text. Where they can't split a bucket, as with equal
    rows, further bits come from a stored row number, ``step`` at a time.
    """
    rest = materialize(docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), F.monotonically_increasing_id().alias("row"),
        F.lit(0).cast("long").alias("parent"), F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - step).alias("cell")), "sized-documents")
    parts, depth, width = [], 0, step
    while True:
        cells = materialize(rest.groupBy("parent", "cell").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("documents")), "hash-cells")
        full = cells.where((F.col("bytes") > limit) & (F.col("documents") > 1)).select("parent", "cell")
        done = depth + width >= NAME_BITS or full.isEmpty()
        placed = _split_cells(cells.drop("documents"), limit, width)
        placed = placed if done else placed.join(full, ["parent", "cell"], "left_anti")
        parts.append(rest.join(placed, ["parent", "cell"]).select(
            "doc_id", "bytes", (F.col("bits") + depth).alias("shard_bits"), F.expr("shiftleft(parent, bits) + shard").alias("shard"), "shard_bytes"))
        if done:
            return reduce(DataFrame.unionByName, parts)
        depth, before = depth + width, width
        width = min(step, NAME_BITS - depth)
        rest = materialize(rest.join(full, ["parent", "cell"], "left_semi").select(
            "doc_id", "bytes", "row", F.expr(f"shiftleft(parent, {before}) + cell").alias("parent"),
            F.shiftrightunsigned(F.xxhash64("row", F.lit(depth)), 64 - width).alias("cell")), "documents-to-split")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every corpus document."""
    return assign_shards(read_corpus(spark, data_dir, "documents"))
