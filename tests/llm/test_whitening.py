"""Spectrum slicing equals numpy's solver, and whitened vectors a direct computation with exact sums."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyframe.llm.spectrum import count_above, leading_eigenpairs, tridiagonal
from skyframe.llm.whitening import whitened_components


def matrices():
    rng = np.random.default_rng(4)
    for size in (1, 2, 3, 10, 64):
        for values in (rng.random(size), np.ones(size), np.arange(size) // 3, 10.0 ** -np.arange(size), 1 + 1e-9 * np.arange(size)):
            q = np.linalg.qr(rng.standard_normal((size, size)))[0]
            matrix = q * values @ q.T
            yield (matrix + matrix.T) / 2
        yield np.diag(np.arange(size, dtype=float))
        yield np.zeros((size, size))


def test_leading_eigenpairs():
    for matrix in matrices():
        size, scale = len(matrix), max(np.abs(matrix).max(), 1e-300)
        values, vectors = leading_eigenpairs(matrix, 4)
        expected = np.linalg.eigvalsh(matrix)[::-1][:4]
        assert np.abs(values - expected).max() < 1e-12 * scale
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * scale
        assert np.abs(vectors.T @ vectors - np.eye(min(4, size))).max() < 1e-12


def test_counts():
    for matrix in matrices():
        for shift in (-0.5, 0.3, 0.7001, 5.5):
            assert count_above(*tridiagonal(matrix), shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    usable = [(i, [math.floor(256 * c) for c in v]) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max(len(x) for _, x in usable)
    usable = [(i, x + [0] * (width - len(x))) for i, x in usable]
    distinct = sorted({tuple(x) for _, x in usable})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    covariance = np.cov(np.array(distinct, float).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    out = []
    for i, x in usable:
        deviation = sum((n * c - s) ** 2 for c, s in zip(x, sums))
        for at in range(k):
            value, vector = values[-1 - at], vectors[:, -1 - at]
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            whitened = (np.array(x) - np.array(sums) / n) @ vector / math.sqrt(value)
            out.append((i, at + 1, n, deviation, round(float(whitened), 8), round(float(value / np.trace(covariance)), 10)))
    return sorted(out, key=repr)


def rows_of_vectors() -> list[tuple]:
    rng = np.random.default_rng(6)
    mixed = rng.standard_normal((9, 9)) * np.arange(1, 10)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((400, 9)) @ mixed)]
    rows += [(i, rows[3][1]) for i in range(400, 700)] + [(5, rows[5][1]), (None, rows[6][1])]
    odd = [None, [None] * 9, [float("nan")] * 9, [float("-inf")] * 9, [], [1.5, 2.5], [-0.0] * 9, [40_000.0] + [0.0] * 8]
    return rows + list(enumerate(odd, 800))


def test_equals_direct_computation(spark):
    rows = rows_of_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", F.lit("x")).withColumn("n", F.lit(None)).repartition(3)
    found = whitened_components(vectors).collect()
    assert sorted(((*r[:4], round(r[4], 8), round(r[5], 10)) for r in found), key=repr) == brute_force(rows, 4)
    assert {r["identity_error"] < 1e-9 for r in found} == {True}
    assert len({r["identity_error"] for r in found}) == 1


def test_too_little_to_whiten(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    assert whitened_components(vectors).count() == 0
    assert whitened_components(vectors.where("vec_id = 3")).count() == 0
    line = vectors.union(spark.createDataFrame([(4, [3.0, 2.0])], vectors.schema))
    assert [r["component"] for r in whitened_components(line).collect()] == [1, 1, 1]


def test_sums_beyond_64_bits_are_an_error(spark):
    vectors = spark.createDataFrame([(1, [1e17]), (2, [0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="64 bits"):
        whitened_components(vectors)
