"""Stretches of words that repeat with a fixed period, as in looping or templated text.

A run has a smallest period q (words q apart are equal), holds its period at
least ``MIN_REPEATS`` times, and can't be extended on either side. Periods are
searched by powers of two. For periods from L up to 2L, the text is cut into
blocks of L words, and a number-theoretic transform gives, for all positions in
the 2L words after a block at once, the sum of squared differences between word
numbers. Where it is zero, the block occurs again; equal distances of neighbouring
blocks are the seeds that are compared word by word and extended to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.llm.text import SPACES, as_bytes, slices

MIN_REPEATS = 4
MIN_WORDS = 6
# The transform's numbers are taken modulo this prime, which has roots of unity up to order 2**23.
PRIME = 998_244_353
GENERATOR = 3
# Numbers transformed together.
TRANSFORM_SIZE = 1 << 19

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False


def number_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one sequence of word numbers, equal for equal words, and where each text starts in it.

    Behind every text stands one number that occurs nowhere else, so that nothing repeats across texts.
    """
    texts = as_bytes(column)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = _IS_WORD[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds[:-1][bounds[:-1] < len(raw)]] |= inside[bounds[:-1][bounds[:-1] < len(raw)]]
    at = np.flatnonzero(begins)
    letters = np.cumsum(inside) if len(raw) else np.zeros(0, np.int64)
    ends = np.append(letters[at] - 1, letters[-1:] if len(at) else 0).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(raw[inside])])
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    starts = np.searchsorted(at, bounds)
    return np.insert(numbers, starts[1:], -1 - np.arange(len(texts))), starts + np.arange(len(texts) + 1)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` (a power of two) powers of ``base`` modulo the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME)])
    return out


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row; the results stand in bit-reversed order."""
    prime, shape, half = np.uint64(PRIME), rows.shape, rows.shape[1] // 2
    while half:
        pairs = rows.reshape(-1, 2, half)
        low, high = pairs[:, 0], pairs[:, 1]
        turned = (low + prime - high) % prime * _powers(pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME), half) % prime
        rows, half = np.stack([(low + high) % prime, turned], axis=1), half // 2
    return rows.reshape(shape)


def _transform_back(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``_transform``."""
    prime, shape, half = np.uint64(PRIME), rows.shape, 1
    while half < shape[1]:
        pairs = rows.reshape(-1, 2, half)
        low, high = pairs[:, 0], pairs[:, 1] * _powers(pow(GENERATOR, PRIME - 1 - (PRIME - 1) // (2 * half), PRIME), half) % prime
        rows, half = np.stack([(low + high) % prime, (low + prime - high) % prime], axis=1), half * 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % prime


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For rows of L numbers and windows of 2L, the sum of squared differences at the window's first L positions.

    Sums are modulo ``PRIME``: equal numbers always give zero, and a zero is nearly always due to equal numbers.
    """
    prime, size = np.uint64(PRIME), blocks.shape[1]
    mirrored = np.zeros_like(windows)
    mirrored[:, 0], mirrored[:, size + 1 :] = blocks[:, 0], blocks[:, :0:-1]
    products = _transform_back(_transform(mirrored) * _transform(windows) % prime)[:, :size]
    squares = np.cumsum(np.pad(windows * windows % prime, ((0, 0), (1, 0))), axis=1)
    there = (squares[:, size : 2 * size] - squares[:, :size]) % prime
    own = (blocks * blocks % prime).sum(axis=1, keepdims=True) % prime
    return (own + there + 2 * (prime - products)) % prime


def _matches(numbers: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``size`` words and the distances, from ``size`` up to twice that, at which they occur again."""
    padded = np.append(numbers, np.full(3 * size, numbers.max() + 1)).astype(np.uint64)
    found = []
    for part in np.array_split(at, max(1, len(at) * 2 * size // TRANSFORM_SIZE)):
        text = padded[part[:, None] + np.arange(3 * size)]
        row, distance = np.nonzero(squared_differences(text[:, :size], text[:, size:]) == 0)
        found.append((part[row], distance + size))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(numbers: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a sequence of numbers, as rows of start, length and period ordered by start, then period.

    No run may be longer than ``longest``. Two prunings keep the work near the
    sequence's length without losing a run: a block can only repeat within 2L
    words if each of its words does, and what lies within a run of a smaller
    period has no larger smallest period.
    """
    n, runs = len(numbers), []
    numbers = np.where(numbers < 0, numbers.max(initial=0) - numbers, numbers)
    order = np.argsort(numbers, kind="stable")
    recurs = np.full(n, n)  # distance to the next equal word
    same = numbers[order[1:]] == numbers[order[:-1]]
    recurs[order[:-1][same]] = (order[1:] - order[:-1])[same]
    inside_until = np.zeros(n, np.int64)  # where the run around each word ends
    size = 1
    while MIN_REPEATS * size <= longest:
        starts = np.arange(len(recurs)) * size
        at = starts[(recurs < 2 * size) & (inside_until[starts] < starts + 3 * size)]
        if len(at):
            at, distance = _matches(numbers, at, size)
            new = at + distance + size > inside_until[at]
            at, distance = at[new], distance[new]
            by_distance = np.lexsort((at, distance))
            at, distance = at[by_distance], distance[by_distance]
            first = np.flatnonzero(np.append(True, (np.diff(distance) != 0) | (np.diff(at) != size))[: len(at)])
            last = np.append(first[1:], len(at))[: len(first)] - 1
            # A run holds its first three periods and so at least two whole blocks that recur at its period.
            enough = (last > first) & (at[last] - at[first] + 3 * size > (MIN_REPEATS - 1) * distance[first])
            found = []
            for begin, end, period in zip(at[first[enough]], at[last[enough]], distance[first[enough]]):
                low, high = max(0, begin - size + 1), min(n - period, end + 2 * size)
                equal = np.pad(numbers[low:high] == numbers[low + period : high + period], 1)
                left, right = np.flatnonzero(equal[1:] & ~equal[:-1]), np.flatnonzero(equal[:-1] & ~equal[1:])
                long = right - left >= max((MIN_REPEATS - 1) * period, MIN_WORDS - period)
                found += [(low + a, b - a + period, period) for a, b in zip(left[long], right[long])]
            for start, length, _ in found:
                part = inside_until[start : start + length]
                np.maximum(part, start + length, out=part)
            runs += found
        recurs = recurs[: len(recurs) // 2 * 2].reshape(-1, 2).max(axis=1)
        size *= 2
    out = np.array(runs, np.int64).reshape(-1, 3)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text with each run cut down to one period.

    Takes ``doc_id, text`` (other columns are not used) and returns, row by row,
    ``doc_id``, ``runs`` (array of start, length and period, counted in words from
    0, ordered by start, then period) and ``collapsed`` (the words that no run
    repeats, joined by one space). Null and blank texts have no runs and collapse
    to an empty text. Repeated rows and null ids are treated like any others; an
    empty table gives an empty one. Texts are read whole, whatever their length.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            numbers, starts = number_words(batch.column("text"))
            runs = find_runs(numbers, int(np.diff(starts).max()) - 1)
            first = np.searchsorted(runs[:, 0], starts)
            runs[:, 0] -= np.repeat(starts[:-1], np.diff(first))
            collapsed = []
            for i, text in enumerate(as_bytes(batch.column("text")).to_pylist()):
                words = text.split()
                if first[i] < first[i + 1]:
                    keep = np.ones(len(words), bool)
                    for start, length, period in runs[first[i] : first[i + 1]]:
                        keep[start + period : start + length] = False
                    words = [words[j] for j in np.flatnonzero(keep)]
                collapsed.append(b" ".join(words))
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], fields=list(run_type))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), fields), pa.array(collapsed, pa.binary())],
                ["doc_id", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"
    return docs.select("doc_id", "text").mapInArrow(search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def describe_runs(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: number of runs, the longest one, and digests of all runs and the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period. ``exponent_milli`` is how often the run holds its period, in thousandths.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    rows = found.select("doc_id", "runs", "collapsed", longest.alias("longest"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
