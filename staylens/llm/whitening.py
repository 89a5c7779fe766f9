"""Whitening of embeddings from exact integer cross-products.

Entries become integers on a fixed grid. Every task packs the bits of equal weight of each dimension
across its rows into 64-bit words: bit planes. The number of rows in which two planes are both set,
counted on whole words, times the weights of the two bits and summed over all pairs of planes, is
the exact cross-product of two dimensions. A further dimension of ones gives the sums of the dimensions
and the number of rows the same way. Spark adds up the integers of all tasks, so the covariance is
centred without rounding, and does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.corpus import read_corpus
from staylens.session import materialize, ship_package

#: Entries are cut to steps of 1/STEPS, and OFFSET makes them positive.
STEPS, OFFSET = 64, 1_000_000
#: Entries beyond this many steps count as so many.
FARTHEST = 1 << 61
#: Cross-products are summed in parts of so many bits, each in a 64-bit number: exact up to 2**38 rows.
PART_BITS = 24
ROWS_AT_ONCE = 1 << 13
COMPONENTS = 16


def on_grid(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the entries as integers. Vectors that are missing or empty or hold a missing or
    non-finite entry are left out."""
    value = lambda c: c.cast("double")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(value(c)) & (F.abs(value(c)) != float("inf")))
    entry = lambda c: F.greatest(F.least(F.floor(value(c) * STEPS), F.lit(FARTHEST)), F.lit(-FARTHEST)) + OFFSET
    return embeddings.where((F.size("embedding") > 0) & F.coalesce(finite, F.lit(False))).select("vec_id", F.transform("embedding", entry).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def cross_products(rows: np.ndarray, bits: int) -> np.ndarray:
    """The cross-products of all pairs of columns of ``rows``, numbers of ``bits`` bits, in parts.

    Part k of the result counts in units of 2**(PART_BITS * k).
    """
    width = rows.shape[1]
    padded = np.zeros((-len(rows) % 64 + len(rows), width), np.uint64)
    padded[: len(rows)] = rows
    planes = [np.ascontiguousarray(np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool), axis=0).T).view(np.uint64) for b in range(bits)]
    parts = np.zeros(((2 * bits - 2) // PART_BITS + 1, width, width), np.int64)
    for a, left in enumerate(planes):
        for b in range(a, bits):
            both = np.stack([np.bitwise_count(row & planes[b]).sum(axis=1, dtype=np.int64) for row in left])
            part, shift = divmod(a + b, PART_BITS)
            parts[part] += (both if a == b else both + both.T) << shift
    return parts


@dataclass(frozen=True)
class Whitening:
    """What turns grid vectors into whitened coordinates. ``sums`` belong to entries less ``shift``."""

    rows: int
    shift: int
    sums: tuple[int, ...]
    largest: int
    projection: np.ndarray
    explained: np.ndarray

    def coordinates(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.shift) - np.array([s / self.rows for s in self.sums])) @ self.projection

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum over dimensions of (rows * entry - sum) squared; None beyond a 64-bit number."""
        exact = np.int64 if len(self.sums) * (self.rows * self.largest) ** 2 < 1 << 63 else object
        apart = (x - self.shift).astype(exact) * self.rows - np.array(self.sums, exact)
        return [d if d < 1 << 63 else None for d in (apart * apart).sum(axis=1).tolist()]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to ``vectors`` (a column x of equally long integer arrays), every row counting once.

    Components come by falling variance; those without variance are left out. Without rows the result
    is None.
    """
    ship_package(vectors.sparkSession)
    shift, highest, width = vectors.agg(F.min(F.array_min("x")), F.max(F.array_max("x")), F.max(F.size("x"))).first()
    if width is None:
        return None
    bits = max(1, (highest - shift).bit_length())

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = _matrix(batch["x"]) - shift
            for low in range(0, len(x), ROWS_AT_ONCE):
                block = x[low : low + ROWS_AT_ONCE]
                total = total + cross_products(np.column_stack([np.ones(len(block), np.int64), block]), bits)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["sums"])

    sums = vectors.select("x").mapInArrow(scatter, "sums array<bigint>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
    size = width + 1
    exact = np.zeros(size * size, object)  # one number for each pair of dimensions
    for row in sums.collect():
        part, pair = divmod(row["pos"], size * size)
        exact[pair] += row["total"] << (PART_BITS * part)
    exact = exact.reshape(size, size)
    rows, totals = exact[0, 0], exact[0, 1:]
    centred = rows * exact[1:, 1:] - np.outer(totals, totals)
    covariance = (centred / (rows * rows)).astype(float)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * width * np.finfo(float).eps]
    return Whitening(rows, shift, tuple(totals), highest - shift, directions[:, order] / np.sqrt(values[order]), values[order] / max(np.trace(covariance), np.finfo(float).tiny))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at its worst entry."""
    size = len(model.explained)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = model.coordinates(_matrix(batch["x"]))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["sums"])

    sums = vectors.select("x").mapInArrow(products, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
    covariance = np.zeros(size * size)
    for row in sums.collect():
        covariance[row["pos"]] = row["total"] / model.rows
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max(initial=0))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector of ``embeddings`` (vec_id, embedding).

    Columns: vec_id, n (distinct vectors that the fit counts once each), deviation (squared distance
    from their mean times n squared, exact; null if it exceeds a 64-bit number), whitened and explained
    (for each component a coordinate, and its share of the variance) and identity_error. Repeated rows each
    get a row. Of vectors of different lengths only those of the most common length (of equally
    common ones the longest) are used. Vectors that all agree have no components.
    """
    spark = embeddings.sparkSession
    rows = on_grid(embeddings)
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], "vec_id bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double")
    alike = F.size("x") == lengths["length"]
    model = fit_whitening(distinct.where(alike), components)
    error = identity_error(distinct.where(alike), model)
    held = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"])
            white = held.value.coordinates(x)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(held.value.deviations(x), pa.int64()), lists], names=["vec_id", "deviation", "whitened"])

    white = rows.where(alike).mapInArrow(project, f"vec_id {dict(rows.dtypes)['vec_id']}, deviation bigint, whitened array<double>")
    return white.select("vec_id", F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                        F.array(*map(F.lit, model.explained.tolist())).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each corpus embedding and component, numbered from 1 by falling variance."""
    white = whiten(read_corpus(spark, data_dir, "embeddings"))
    each = white.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "at.whitened", "at.explained", "identity_error")
