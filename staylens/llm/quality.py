"""A document quality score from statistics of the text.

Random Fourier features approximate a Gaussian kernel over the statistics. Ridge weights solve the
normal equations, which every partition sums up for its own rows, and an isotonic curve turns the
result into a probability. The curve is fitted on rows that the weights have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.corpus import map_text_blocks, read_corpus, texts_of
from staylens.llm.training_sample import fold, labelled_texts
from staylens.llm.word_hashes import shingle_sets, text_bytes, word_hashes
from staylens.session import materialize

TRAINING_ROWS = 20_000
FOLDS, HELD_OUT = 4, 2
#: Kinds of bytes whose share of the text is a statistic.
KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:", "shouts": b"!?", "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "brackets": b"\"'()[]-", "spaces": b" \t", "breaks": b"\r\n", "foreign": bytes(range(128, 256)),
}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; an empty text has only zeros."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    columns = [np.log1p(size)]
    for kind in KINDS.values():
        member = np.zeros(256, bool)
        member[list(kind)] = True
        sums = np.concatenate([[0], np.cumsum(member[data], dtype=np.int64)])
        columns.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1))
    words, word_offsets = word_hashes(texts)
    n_words = np.diff(word_offsets)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(word_offsets[:-1], word_offsets[1:])])
    shingles = np.diff(shingle_sets(texts)[1])
    columns += [np.log1p(size / np.maximum(n_words, 1)), distinct / np.maximum(n_words, 1) ** 0.9, shingles / np.maximum(n_words - 4, 1)]
    return np.column_stack(columns)


@dataclass(frozen=True)
class QualityModel:
    """All numbers that turn statistics into a score; ``levels`` are the steps of the isotonic curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    inputs: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.scale @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(statistics))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.inputs, self.levels), 0, 1)


def fit_quality(samples: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 5) -> QualityModel:
    """Fit the model to ``samples`` (doc_id, text, label), a bounded set of labelled texts.

    Without samples, or with one kind of label, every score is the mean label, or 0.5.
    """
    def describe(texts: pa.Array) -> dict[str, object]:
        rows = text_statistics(texts)
        return {"statistics": pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())}

    described = materialize(
        map_text_blocks(samples, describe, {"statistics": "array<double>"}, carry=("doc_id", "label")).repartition(16, "doc_id"), "statistics")
    count = len(KINDS) + 4
    sums = described.agg(F.count(F.lit(1)), F.avg("label"), *[f(F.get("statistics", F.lit(i))) for i in range(count) for f in (F.avg, F.stddev_pop)]).first()
    rng = np.random.default_rng(seed)
    blank = np.zeros(features + 1)
    model = QualityModel(
        np.array(sums[2::2], float), np.maximum(np.array(sums[3::2], float), 1e-6), rng.normal(size=(count, features)) / width,
        rng.uniform(0, 2 * np.pi, features), blank, np.zeros(1), np.full(1, 0.5 if sums[1] is None else sums[1]))
    if not sums[0] or sums[1] in (0, 1):
        zeros, ones = np.zeros(count), np.ones(count)
        return QualityModel(zeros, ones, model.directions, model.phases, blank, model.inputs, model.levels)

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = model.features(np.array(batch["statistics"].to_pylist()).reshape(-1, count))
            total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0
    parts = described.where(~calibrating).select("statistics", "label").mapInArrow(normal_equations, "total binary").collect()  # one small matrix a partition
    total = sum(np.frombuffer(p["total"]).reshape(features + 1, features + 2) for p in parts)
    solved = np.linalg.solve(total[:, :-1] + ridge * max(1.0, total[-1, -2]) / features * np.eye(features + 1), total[:, -1])
    model = QualityModel(model.mean, model.scale, model.directions, model.phases, solved, model.inputs, model.levels)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(np.array(batch["statistics"].to_pylist()).reshape(-1, count))
            yield pa.RecordBatch.from_arrays([batch["label"].cast(pa.float64()), pa.array(raw)], names=["label", "raw"])

    unseen = described.where(calibrating).select("statistics", "label").mapInArrow(predict, "label double, raw double")
    if unseen.isEmpty():
        return QualityModel(model.mean, model.scale, model.directions, model.phases, solved, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(unseen)
    return QualityModel(model.mean, model.scale, model.directions, model.phases, solved, curve.boundaries.toArray(), curve.predictions.toArray())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document; a missing text counts as empty."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_blocks(texts_of(docs), lambda texts: {"score": held.value.score(text_statistics(texts))}, {"score": "double"})


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every corpus document, learnt from the labels outside the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents")
    samples = labelled_texts(docs, read_corpus(spark, data_dir, "labels"), "quality", FOLDS, HELD_OUT, TRAINING_ROWS)
    scored = score_quality(docs, fit_quality(samples))
    return scored.select("doc_id", F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
