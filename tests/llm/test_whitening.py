"""Whitening against sums over whole numbers and against NumPy's covariance."""

import math
import random

import numpy as np

from staylens.llm.whitening import cross_products, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_bit_planes_give_exact_cross_products():
    rng = random.Random(5)
    for bits in (1, 7, 40, 62):
        rows = [[rng.randrange(1 << bits) for _ in range(4)] for _ in range(131)]
        parts = cross_products(np.array(rows), bits)
        for i in range(4):
            for j in range(4):
                assert sum(int(p[i, j]) << 24 * k for k, p in enumerate(parts)) == sum(r[i] * r[j] for r in rows)


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)] + [(1000 + i, data[0].tolist(), 0) for i in range(200)]
    rows += [(7, None, 1), (8, [1.0, None, 1.0, 1.0, 1.0], 1), (9, [1.0, math.nan, 1.0, 1.0, 1.0], 1), (10, [math.inf] * 5, 1), (11, [], 1), (12, [1.0, 2.0], 1)]
    found = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, SCHEMA), components=4).collect()}
    assert set(found) == {*range(300), *range(1000, 1200)}
    x = np.unique(np.floor(64 * data.astype(float)).astype(int) + 1_000_000, axis=0)
    assert found[0].n == len(x) and found[0].identity_error < 1e-9
    values = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    assert np.allclose(found[0].explained, values[:4] / values.sum(), rtol=1e-9)
    white = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)
    own = [math.floor(64 * float(c)) + 1_000_000 for c in data[3]]
    assert found[3].deviation == sum((len(x) * c - int(s)) ** 2 for c, s in zip(own, x.sum(axis=0)))
    assert found[1005].whitened == found[0].whitened


def test_few_equal_or_huge_vectors(spark):
    assert whiten(spark.createDataFrame([(1, None, 0)], SCHEMA)).collect() == []
    same = whiten(spark.createDataFrame([(1, [0.5, 0.5], 0), (None, [0.5, 0.5], 0)], SCHEMA)).collect()
    assert [(r.vec_id, r.n, r.deviation, r.whitened) for r in same] == [(1, 1, 0, []), (None, 1, 0, [])]
    huge = whiten(spark.createDataFrame([(1, [3e38, 0.0], 0), (2, [-3e38, 1.0], 0), (3, [0.0, 0.0], 0)], SCHEMA)).collect()
    assert [r.deviation for r in huge] == [None, None, 64**2]
    assert fit_whitening(spark.createDataFrame([], "x array<bigint>")) is None
