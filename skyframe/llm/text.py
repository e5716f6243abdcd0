"""Words and shingles of Arrow text columns as numpy arrays.

A word is a run of bytes other than space and tab to carriage return, the same
white space that ``bytes.split`` uses. Null texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
# Bytes of text handled at once: numpy work takes about 50 times as much memory.
SLICE_BYTES = 2 << 20
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """Each word's hash, the row it stands in, and its byte range in that row's text."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def as_bytes(column: pa.Array) -> pa.Array:
    """A text column as binary, null as empty."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def release_memory() -> None:
    """Give freed memory back to the system: a worker process lives on and would keep it through later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``, or one longer row."""
    release_memory()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_words(column: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every row; ``lower`` first turns A-Z into a-z.

    The hash is a polynomial in the word's bytes, so that a whole column is
    summed at once, then mixed with the word's length.
    """
    texts = as_bytes(column)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(raw):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    inside = _IS_WORD[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    if not len(starts):
        return Words(starts.astype(np.uint64), starts, starts, starts)
    codes = _BYTE_CODES[_LOWER[raw] if lower else raw] * _powers(len(raw), MULTIPLIER)
    codes[~inside] = 0
    sums = np.add.reduceat(codes, starts)
    sums *= _powers(len(raw), pow(MULTIPLIER, -1, 2**64))[starts]
    row = np.searchsorted(bounds, starts, "right") - 1
    return Words(mix(sums + (ends - starts).astype(np.uint64)), row, starts - bounds[row], ends - bounds[row])


def hash_shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``k`` words within a row; a row with fewer words gives one run of them all.

    Returns the hashes, their rows and the index of each run's first word, in text order.
    """
    n = len(words.hash)
    if not n:
        return words.hash, words.row, words.row
    factors = mix(np.arange(1, k + 1, dtype=np.uint64))
    first = np.flatnonzero(np.concatenate(([True], words.row[1:] != words.row[:-1])))
    counts = np.diff(np.append(first, n))
    total = np.zeros(n, np.uint64)
    left = np.repeat(first + counts, counts) - np.arange(n)  # words from here to the end of the row
    for j in range(k):
        here = left > j
        total[here] += words.hash[np.flatnonzero(here) + j] * (factors[j] | np.uint64(1))
    keep = left >= k
    keep[first] = True
    at = np.flatnonzero(keep)
    return mix(total[at] + np.minimum(left[at], k).astype(np.uint64)), words.row[at], at


def run_hasher(words: Words) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the runs of words from each start up to each end, of any lengths."""
    n = len(words.hash)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hash * _powers(n, MULTIPLIER))))
    inverse = _powers(n, pow(MULTIPLIER, -1, 2**64))
    return lambda start, end: mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def newline_counts(column: pa.Array, words: Words) -> np.ndarray:
    """For each word, the number of line breaks before it in the whole column."""
    texts = as_bytes(column)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] == ord("\n"))
    return np.searchsorted(breaks, words.start + bounds[words.row] - bounds[0])
