"""The bit-sliced search equals brute force over integer products."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from skyframe.llm import topk_search


def brute_force(rows: list[tuple], k: int) -> set[tuple]:
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in usable if i % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return out


def test_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(12)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]  # copies tie
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [5000.0] * 12, [40_000.0] + [0.1] * 11, [-3e5] * 12, [1e7, -1e7] + [0.0] * 10, [-1.5] * 12, [0.0] * 12, [0.2, 0.1]]
    rows += [(i, v) for i, v in enumerate(odd, 395)] + [(None, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x")).repartition(3)
    for k in (10, 1000):
        found = topk_search.top_k(vectors, F.col("vec_id") % 5 == 0, k)
        assert {tuple(r) for r in found.collect()} == brute_force(rows, k)
    assert topk_search.top_k(vectors.where(F.lit(False)), F.col("vec_id") % 5 == 0).count() == 0


def test_visits_are_not_broadcast(spark):
    """Each group of queries stands once for every block of the index, which Spark's estimates leave out."""
    vectors = spark.createDataFrame([(i, [i * 0.5, 1.0]) for i in range(20)], "vec_id long, embedding array<double>")
    found = topk_search.top_k(vectors, F.col("vec_id") % 5 == 0, 1)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
