"""Reading corpus tables, and running Python over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import ship_package


#: Python works on so many bytes of text at once.
BLOCK_BYTES = 500_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make this package known to Python workers, and let them take texts in small batches.

    Spark would send up to 64 MB at once, which its executors and every worker then hold several
    times. A size that the session sets itself stays.
    """
    ship_package(spark)
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, "8m")


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One corpus table, ``<data_dir>/<table>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; a missing text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def map_text_blocks(
    docs: DataFrame, compute: Callable[[pa.Array], dict[str, object]], new: dict[str, str],
    carry: tuple[str, ...] = ("doc_id",), block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``compute`` over the texts in blocks of at most ``block_bytes`` bytes of UTF-8.

    ``compute`` takes an Arrow array of texts and returns a value per text for each column of
    ``new`` (name to type). The columns in ``carry`` pass through unchanged. A text longer than
    the limit forms a block of its own; no text is cut.
    """
    prepare_workers(docs.sparkSession)
    width = len(carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(width)
            for low, high in block_ranges(pc.binary_length(texts).to_numpy(zero_copy_only=False), block_bytes):
                made = compute(texts.slice(low, high - low))
                arrays = [batch.column(i).slice(low, high - low) for i in range(width)]
                arrays += [x if isinstance(x := made[n], pa.Array) else pa.array(x) for n in new]
                yield pa.RecordBatch.from_arrays(arrays, names=[*carry, *new])

    types = dict(docs.dtypes)
    return docs.select(*carry, "text").mapInArrow(run, ", ".join(f"{n} {t}" for n, t in {**{c: types[c] for c in carry}, **new}.items()))


def text_column(compute: Callable[[pa.Array], pa.Array | np.ndarray], kind: str) -> Callable[[Column | str], Column]:
    """A function from a text column to one of type ``kind``, which ``compute`` makes block by block."""
    def run(texts: pa.Array) -> pa.Array:
        cuts = block_ranges(pc.binary_length(texts).to_numpy(zero_copy_only=False), BLOCK_BYTES)
        return pa.chunked_array([pa.array(compute(texts.slice(low, high - low))) for low, high in cuts], kinds[kind]).combine_chunks()

    kinds = {"double": pa.float64(), "boolean": pa.bool_()}
    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, kind)


def block_ranges(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose lengths add up to at most ``limit`` each, or hold one item."""
    low, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if i > low and total + n > limit:
            yield low, i
            low, total = i, 0
        total += n
    if len(lengths):
        yield low, len(lengths)
