"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. A block of the index holds, per dimension
and binary digit, one bitmap over its rows. A query adds the bitmaps that its own
digits select, for all rows at once, then picks the best rows from the most
significant digit of the sums downwards. Rows that tie at the end are taken by
smallest id, so the answer is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.llm.vectors import as_matrix
from skyframe.session import materialise
from skyframe.sources.tables import read_table

SCALE = 1024
NEIGHBOURS = 10
BLOCK_ROWS = 16_384
QUERIES_TOGETHER = 128
# Scaled components from here on can't be told from each other in 64 bits.
LARGEST = 2**61


def quantise(vectors: DataFrame) -> DataFrame:
    """``vec_id, values``: each component x as floor(1024 * x).

    Null vectors and ones with a null or non-finite component are left out; a
    scaled component of 2**61 or more is an error.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    values = F.transform(scaled, lambda x: F.when(F.abs(x) < LARGEST, F.floor(x)).otherwise(F.raise_error(F.lit("vector components are too large to search exactly"))))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(usable).select(F.col("vec_id").cast("long"), values.alias("values"))


def build_index(vectors: DataFrame) -> DataFrame:
    """Bit slices of quantised vectors: one row per block of at most ``BLOCK_ROWS`` vectors, ordered by id."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids, values = part.column("vec_id").to_numpy(), as_matrix(part.column("values"))
                order = np.argsort(ids, kind="stable")
                low = int(values.min(initial=0))
                digits = max(1, int(values.max(initial=0) - low).bit_length())
                shifted = np.zeros((values.shape[1], -(-len(ids) // 64) * 64), np.int64)
                shifted[:, : len(ids)] = (values[order] - low).T
                slices = np.packbits((shifted[:, None, :] >> np.arange(digits)[None, :, None] & 1).astype(bool), axis=2, bitorder="little")
                yield pa.RecordBatch.from_pydict(
                    {"ids": [ids[order].tobytes()], "low": [low], "digits": [digits], "slices": [slices.tobytes()]}
                )

    return vectors.mapInArrow(build, "ids binary, low long, digits long, slices binary")


def add_slices(slices: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bitmaps of the digits of every row's inner product with ``query``, and a constant to add to it.

    A negative weight counts the inverted digits, which shifts all sums alike.
    Bitmaps of one digit are added three at a time: their sum stays, their carry moves up.
    """
    digits = slices.shape[1]
    planes = np.where((query < 0)[:, None, None], ~slices, slices)
    weights = np.abs(query)
    columns: list[list[np.ndarray]] = [[] for _ in range(digits + int(weights.max(initial=0)).bit_length() + len(query).bit_length() + 1)]
    for i in range(int(weights.max(initial=0)).bit_length()):
        chosen = planes[(weights >> i) & 1 == 1]
        for j in range(digits):
            columns[i + j].append(chosen[:, j])
    total = []
    for at, column in enumerate(columns):
        rows = np.concatenate([np.zeros((1, slices.shape[2]), np.uint64), *column])
        while len(rows) > 1:
            third = max(1, len(rows) // 3)
            a, b = rows[:third], rows[third : 2 * third]
            c = rows[2 * third : 3 * third] if len(rows) > 2 else np.zeros_like(a)
            either = a ^ b
            if at + 1 < len(columns):
                columns[at + 1].append(a & b | either & c)
            rows = np.concatenate([either ^ c, rows[3 * third :]])
        total.append(rows[0])
    return total, sum(query[query < 0].tolist()) * (2**digits - 1)


def best_rows(total: list[np.ndarray], alive: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest sums among the rows of the bitmap ``alive``, ties to the first rows."""
    sure, tied = np.zeros_like(alive), alive
    for plane in reversed(total):
        more = sure | tied & plane
        n = int(np.bitwise_count(more).sum())
        if n > k:
            tied = tied & plane
        else:
            sure, tied = more, tied & ~plane
    positions = [np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")) for bitmap in (sure, tied)]
    return np.concatenate([positions[0], positions[1][: max(0, k - len(positions[0]))]])


def top_k(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query vector.

    Queries are the rows of ``vectors (vec_id, embedding)`` that satisfy
    ``is_query``; a query is never its own neighbour. Returns ``query_id, rank,
    vec_id, score``, ties to the smaller vec_id, fewer than ``k`` rows if there
    are no more vectors. Rows with unusable vectors (see ``quantise``) or null
    ids take no part; vectors of different lengths are compared as if the shorter
    ended in zeros. A score beyond 64 bits is an error. Repeated rows are separate neighbours. Other columns are not used.
    """
    usable = quantise(vectors.where("vec_id is not null"))
    index = materialise(build_index(usable), "slices")
    blocks = max(1, index.count())
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    # Few blocks are copied, so that all cores have work; each copy takes a part of the queries.
    copies = -(-tasks // blocks)

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    index = index.withColumn("block", F.pmod(F.xxhash64("ids"), F.lit(blocks))).withColumn("copy", numbers(copies))

    def together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES_TOGETHER):
                part = batch.slice(start, QUERIES_TOGETHER)
                values = as_matrix(part.column("values"))
                yield pa.RecordBatch.from_pydict({"query_ids": [part.column("vec_id").to_numpy().tobytes()], "queries": [values.tobytes()]})

    queries = quantise(vectors.where("vec_id is not null").where(is_query)).distinct().mapInArrow(together, "query_ids binary, queries binary")
    queries = queries.withColumn("copy", F.pmod(F.xxhash64("query_ids"), F.lit(copies))).withColumn("block", numbers(blocks))
    # Every group of queries visits every block of the index. Together the visits are much larger than the
    # queries, from which Spark guesses their size, so they must not be broadcast.
    place = max(blocks, tasks), "block", "copy"
    visits = queries.repartition(*place).hint("merge").join(index.repartition(*place), ["block", "copy"]).drop("block", "copy")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for visit in batch.to_pylist():
                ids, query_ids = np.frombuffer(visit["ids"], np.int64), np.frombuffer(visit["query_ids"], np.int64)
                queries = np.frombuffer(visit["queries"], np.int64).reshape(len(query_ids), -1)
                slices = np.frombuffer(visit["slices"], np.uint64).reshape(-1, visit["digits"], -(-len(ids) // 64))
                shared = min(queries.shape[1], len(slices))
                found = []
                for query_id, query in zip(query_ids, queries[:, :shared]):
                    total, constant = add_slices(slices[:shared], query)
                    alive = np.zeros(slices.shape[2] * 64, bool)
                    alive[: len(ids)] = ids != query_id
                    at = best_rows(total, np.packbits(alive, bitorder="little").view(np.uint64), k)
                    bits = np.array([plane[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1) for plane in total]).astype(object)
                    score = (bits << np.arange(len(total))[:, None]).sum(0) + constant + sum(query.tolist()) * visit["low"]
                    found.append((np.full(len(at), query_id), ids[at], score.astype(np.int64)))  # an error if a score needs more than 64 bits
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = visits.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Ten best neighbours of every hundredth vector."""
    return top_k(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
