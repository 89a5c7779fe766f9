"""Labelled documents to fit a classifier on, up to a bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import materialize


def fold(folds: int):
    """The fold of a document: the CRC-32 checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """Texts with their label (0 or 1) from all folds but ``held_out``, at most ``most`` rows.

    Beyond the bound, the rows with the smallest hashes of their ids are taken. Rows without an id,
    a text or a label don't take part. Columns: doc_id, text and label.
    """
    usable = labels.where((fold(folds) != held_out) & F.col(label).isin(0, 1))
    chosen = materialize(
        usable.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "labelled-ids")
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").alias("id"), "text")
    # The chosen ids are bounded by ``most``, so they can be sent to every task.
    joined = texts.join(F.broadcast(chosen), F.col("id") == F.col("doc_id")).select("doc_id", "text", "label")
    return materialize(joined, "labelled-texts")
