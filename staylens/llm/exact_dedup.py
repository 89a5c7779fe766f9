"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row for each distinct text ever
accepted. New documents are reduced to one row per digest, matched against the index with a
sort-merge anti-join, and the digests it lacks are appended. Texts never enter the index, and a
text shared by millions of documents is one row before anything is joined.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.corpus import read_corpus
from staylens.session import materialize, work_path


@dataclass(frozen=True)
class DigestIndex:
    """A stored index: its folder and the number of buckets it was made with."""

    spark: SparkSession
    path: str
    buckets: int = 64

    @property
    def table(self) -> str:
        """The index as a bucketed table; sessions that open the same folder share its rows."""
        name = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
        return name

    def add(self, groups: DataFrame) -> None:
        """Append the digests the index lacks. Adding the same rows again changes nothing."""
        new = groups.join(self.spark.table(self.table).select("digest").hint("merge"), "digest", "left_anti")
        # Spark puts a row into the bucket of this number; one task for each bucket makes one file.
        (new.select("digest", "keep_id").repartition(F.pmod(F.hash("digest"), F.lit(self.buckets)))
            .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
            .option("path", self.path).saveAsTable(self.table))

    def rows(self) -> DataFrame:
        """All digests with the document kept for each, read without the bucketing, so that a
        join with many copies of one text can be split at run time."""
        return self.spark.read.schema("digest BINARY, keep_id BIGINT").parquet(self.path)


def text_digest(text: Column) -> Column:
    """The SHA-256 digest of a text; a missing text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to ``index`` and tell for each row which document stands for its text.

    Columns: doc_id, digest, keep_id, group_size (rows of ``docs`` with this text) and kept. Of
    equal texts the largest doc_id stays, unless an earlier batch already put the text into the
    index: then that document stays. Repeated rows of the document that stays are all marked as
    kept; ``drop_exact_copies`` leaves one of them. Without rows the result is empty.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"))
    groups = materialize(
        rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
    index.add(groups)
    known = groups.drop("keep_id").join(index.rows(), "digest")
    return rows.join(known.hint("merge"), "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def _without_texts(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id and text digest stand in ``dropped`` (doc_id, text_key).

    The dropped keys are stored first, so Spark knows their size when it plans the anti-join and
    moves the texts only if the keys are too many to broadcast.
    """
    stored = materialize(dropped.select(F.col("doc_id").alias("_dropped_doc_id"), F.col("text_key").alias("_dropped_text_key")).distinct(), "dropped-rows")
    same = docs["doc_id"].eqNullSafe(stored["_dropped_doc_id"]) & (text_digest(docs["text"]) == stored["_dropped_text_key"])
    return docs.join(stored, same, "left_anti")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus document with the equal document that stays, against an index begun empty."""
    result = deduplicate(read_corpus(spark, data_dir, "documents"), DigestIndex(spark, work_path(spark, "digest-index")))
    return result.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest doc_id.

    Rows that repeat both the doc_id and the text leave one row too. ``data_dir`` is not read.
    """
    decided = deduplicate(docs, DigestIndex(spark, work_path(spark, "digest-index"))).where("group_size > 1")
    pairs = materialize(
        decided.groupBy("doc_id", F.col("digest").alias("text_key"), "kept").agg(F.count(F.lit(1)).alias("n")), "copies")
    left = _without_texts(docs, pairs.where(~F.col("kept")))
    repeated = pairs.where("kept AND n > 1")
    if repeated.isEmpty():
        return left
    others = _without_texts(left, repeated)
    keys = materialize(repeated.select(F.col("text_key").alias("_repeated_text")), "repeated-texts")
    one_each = left.join(keys, text_digest(left["text"]) == keys["_repeated_text"], "left_semi").dropDuplicates(["text"])
    return others.unionByName(one_each)
