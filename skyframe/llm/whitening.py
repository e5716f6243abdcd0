"""Whitened embeddings: uncorrelated leading components of unit variance.

Vectors are turned into integers, so that counts, sums and deviations are exact.
Every distinct vector counts once towards the covariance, however many copies
there are. Tasks add up matrices of the vectors' width; only their sum reaches
the driver, which finds the leading components (``spectrum``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.spectrum import EPSILON, leading_eigenpairs
from skyframe.llm.vectors import as_matrix
from skyframe.session import materialise
from skyframe.sources.tables import read_table

SCALE = 256
COMPONENTS = 4


class Whitening(NamedTuple):
    """What turns integer vectors into whitened ones."""

    n: int  # distinct vectors
    sums: np.ndarray  # of each dimension, exact
    variances: np.ndarray  # of each component, falling
    components: np.ndarray  # unit vectors as columns
    explained: np.ndarray  # each component's part of the total variance
    identity_error: float  # largest difference between the whitened vectors' covariance and the identity

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector's difference from the mean, as exact integers."""
        return self.n * vectors - self.sums

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.n @ self.components / np.sqrt(self.variances)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: each component c as floor(256 * c); vectors that are null or hold null or non-finite components are left out."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return vectors.where(finite).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def _add_up(vectors: DataFrame, width: int, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``of``, a matrix for each batch of them.

    Each task sends one matrix, row by row, and equal rows are added on the executors.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(as_matrix(batch.column("x"), width)) for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "sums": list(total)})

    def add_rows(rows: pa.Table) -> pa.Table:
        sums = rows["sums"].combine_chunks()
        return pa.table({"row": rows["row"][:1], "sums": [sums.flatten().to_numpy().reshape(len(sums), -1).sum(axis=0)]})

    schema = f"row long, sums array<{kind}>"
    rows = vectors.select("x").mapInArrow(add, schema).groupBy("row").applyInArrow(add_rows, schema)
    return np.array([r["sums"] for r in sorted(rows.collect())])


def fit_whitening(vectors: DataFrame, k: int = COMPONENTS) -> Whitening | None:
    """Fit up to ``k`` components to the distinct vectors ``x``; None if there are no vectors.

    Vectors of different lengths are compared as if the shorter ended in zeros.
    Components without variance are left out. The driver holds a matrix of the
    vectors' width. An error is raised if sums can't be exact in 64 bits.
    """
    about = (F.count("*"), F.min(F.size("x")), F.max(F.size("x")), F.max(F.greatest(F.array_max("x"), -F.array_min("x"))))
    distinct = materialise(vectors.select("x").distinct(), "distinct-vectors")
    n, shortest, width, largest = distinct.agg(*about).first()
    if n and shortest < width:
        filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), width - F.size("x")))
        distinct = materialise(distinct.select(filled.alias("x")).distinct(), "distinct-vectors")
        n = distinct.count()
    if not n or not width:
        return None
    if n * largest >= 2**58:
        raise ValueError(f"sums of {n} vectors with components up to {largest / SCALE:g} do not fit 64 bits")
    sums = _add_up(distinct, width, "long", lambda x: x.sum(axis=0, keepdims=True))[0]
    nothing = np.zeros(0)
    model = Whitening(n, sums, nothing, nothing, nothing, 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        centred = model.deviations(x) / n
        return centred.T @ centred

    covariance = _add_up(distinct, width, "double", products) / n
    values, components = leading_eigenpairs(covariance, k)
    varied = values > 8 * width * EPSILON * values.max()
    model = model._replace(variances=values[varied], components=components[:, varied], explained=values[varied] / max(np.trace(covariance), EPSILON))
    if not varied.any():
        return model

    def whitened_products(x: np.ndarray) -> np.ndarray:
        return model.project(x).T @ model.project(x)

    identity = _add_up(distinct, width, "double", whitened_products) / n
    return model._replace(identity_error=float(np.abs(identity - np.eye(len(identity))).max()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened``, one row for each row of ``vectors (vec_id, x)``.

    ``deviation`` is the sum over dimensions of (n * x - sum)², exact, with up to
    38 digits. ``whitened`` holds the vector's components.
    """
    exact = pa.decimal128(38, 0)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x"), len(model.sums))
            differences = model.deviations(x)
            if float(np.abs(differences).max(initial=0)) ** 2 * len(model.sums) < 2**62:
                deviation = pa.array((differences**2).sum(axis=1)).cast(exact)
            else:  # Python's integers have no limit
                deviation = pa.array([Decimal(d) for d in (differences.astype(object) ** 2).sum(axis=1)], exact)
            whitened = pa.array(list(model.project(x)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, whitened], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(apply, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_components(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector of ``vectors (vec_id, embedding)`` and each of up to ``k`` components, numbered from 1.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error`` (see ``Whitening``). Unusable vectors (``integer_vectors``) have no
    rows; repeated rows and null ids are kept; other columns are not used. If no
    vector differs from another, there are no components and so no rows.
    """
    rows = integer_vectors(vectors)
    model = fit_whitening(rows, k) or Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    if not len(model.explained):
        rows = rows.limit(0)
    rows = whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four leading whitened components of every embedding; a deviation beyond 64 bits is null."""
    rows = whitened_components(read_table(spark, tables, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
