"""Removing passages that repeat across documents, wherever in a line they start or end.

Words are compared with A-Z lower-cased and white space collapsed. A word is
repeated if it lies in a run of ``min_words`` words, or in a whole line, that
occurs earlier, by doc_id and position. Neighbouring repeated words make a
passage, which is removed if it has enough words, so short lines that many texts
share by chance stay. Where a text goes on repeating itself, copies overlap the run
that they repeat; that run stays whole.

Hashing the run at every word would take more room than the texts. Each run is
therefore named by the least hash among its shorter shingles, its anchor, and
neighbouring runs with the same anchor are hashed together as one span. Equal
runs have equal anchors, so single runs are compared only between different spans
with the same anchor, and only at the first place of each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.llm.text import SPACES, Words, hash_words, newline_counts, run_hasher, slices
from skyframe.session import materialise
from skyframe.sources.tables import read_table

MIN_PASSAGE_WORDS = 50
# Fewer words than this of a line that goes on differently are taken for chance and stay with their line.
MIN_PIECE_WORDS = 5
UNITS = "digest long, anchor long, doc_id long, doc_key long, start int, n_words int"
REMOVED = "array<struct<start:bigint,end:bigint,first_doc_id:bigint>>"
WORD = re.compile(f"[^{SPACES.decode()}]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def find_lines(column: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every line with words."""
    line = newline_counts(column, words)
    new = np.flatnonzero((line[1:] != line[:-1]) | (words.row[1:] != words.row[:-1])) + 1
    return np.concatenate(([0], new)), np.append(new, len(line))


def find_spans(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and anchor of every span; each run of ``min_words`` words lies in the span of its anchor."""
    n, size = len(words.hash), (min_words + 1) // 2
    runs = np.flatnonzero(words.row[: max(n - min_words + 1, 0)] == words.row[min_words - 1 :])
    if not len(runs):
        return runs, runs, runs
    at = np.arange(n - size + 1)
    shingles = run_hasher(words)(at, at + size)
    least, width = at, 1
    while width < min_words - size + 1:
        step = min(width, min_words - size + 1 - width)
        left, right = least[:-step], least[step:]
        least, width = np.where(shingles[right] < shingles[left], right, left), width + step
    anchors = least[runs]
    new = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    first, last = np.concatenate(([0], new)), np.append(new, len(runs)) - 1
    return runs[first], runs[last] + min_words, shingles[anchors[first]]


def unit_batch(batch: pa.RecordBatch, words: Words, start: np.ndarray, end: np.ndarray, anchor: pa.Array) -> pa.RecordBatch:
    row = words.row[start]
    ids = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "doc_key")]
    place = start - np.searchsorted(words.row, row)
    columns = [pa.array(run_hasher(words)(start, end).view(np.int64)), anchor, *ids, pa.array(place, pa.int32()), pa.array(end - start, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, UNITS.replace(",", "").split()[::2])


def hash_units(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per span, with its anchor, and per line too short to hold a span: its digest, document, first word and number of words."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), lower=True)
            if len(words.hash):
                start, end = find_lines(batch.column("text"), words)
                short = end - start < min_words
                yield unit_batch(batch, words, start[short], end[short], pa.nulls(int(short.sum()), pa.int64()))
                start, end, anchor = find_spans(words, min_words)
                yield unit_batch(batch, words, start, end, pa.array(anchor.view(np.int64)))

    return docs.mapInArrow(split, UNITS)


def hash_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per run of ``min_words`` words in the ``spans`` of each document."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, spans = hash_words(batch.column("text"), lower=True), batch.column("spans")
            inner = spans.flatten()
            row = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
            first = np.searchsorted(words.row, row) + inner.field("start").to_numpy()
            counts = inner.field("n_words").to_numpy().astype(np.int64) - min_words + 1
            start = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield unit_batch(batch, words, start, start + min_words, pa.nulls(len(start), pa.int64()))

    return docs.mapInArrow(split, UNITS)


def first_places(units: DataFrame) -> DataFrame:
    """Where each different unit occurs first, and how often it occurs."""
    return units.groupBy("digest", "n_words", "anchor").agg(F.min(F.struct("doc_id", "doc_key", "start")).alias("first"), F.count(F.lit(1)).alias("n"))


def later_places(units: DataFrame, firsts: DataFrame) -> DataFrame:
    """The units that occur earlier, with the document of their first occurrence."""
    repeated = firsts.where("n > 1").select("digest", "n_words", "first", "first_doc_id")
    later = units.join(repeated, ["digest", "n_words"]).where(F.struct("doc_id", "doc_key", "start") != F.col("first"))
    return later.select("doc_key", "start", "n_words", "first_doc_id")


def trace_spans(firsts: DataFrame, runs: DataFrame) -> DataFrame:
    """``firsts`` with the document where each unit begins first: the first run of a new span can be one of the later ``runs``."""
    begun = runs.groupBy("doc_key", "start").agg(F.first("first_doc_id").alias("begun_doc_id"), F.lit(True).alias("begun"))
    begun = begun.withColumnsRenamed({"doc_key": "begun_key", "start": "begun_at"})
    same = (F.col("first.doc_key") == F.col("begun_key")) & (F.col("first.start") == F.col("begun_at")) & F.col("anchor").isNotNull()
    first_doc_id = F.when(F.col("begun"), F.col("begun_doc_id")).otherwise(F.col("first.doc_id"))
    return firsts.where("n > 1").join(begun, same, "left").withColumn("first_doc_id", first_doc_id)


def repeated_words(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document key, the ranges of words that occur earlier, with the document of their first occurrence."""
    units = materialise(hash_units(docs, min_words), "units")
    firsts = materialise(first_places(units), "first-units")
    shared = firsts.where("anchor is not null").groupBy("anchor").agg(F.count(F.lit(1)).alias("spans")).where("spans > 1").select("anchor")
    spans = firsts.join(shared, "anchor").select("first.doc_key", F.struct("first.start", "n_words").alias("span"))
    spans = spans.groupBy("doc_key").agg(F.collect_list("span").alias("spans"))
    runs = materialise(hash_runs(docs.join(spans, "doc_key"), min_words), "runs")
    runs = materialise(later_places(runs, first_places(runs).withColumn("first_doc_id", F.col("first.doc_id"))), "later-runs")
    later = later_places(units, trace_spans(firsts, runs)).union(runs)
    return later.groupBy("doc_key").agg(F.collect_set(F.struct("start", "n_words", "first_doc_id")).alias("repeated"))


def join_ranges(repeated: list[dict], min_words: int) -> list[tuple[int, int, int | None]]:
    """First word, end and first document of every passage that the ranges make up."""
    passages: list[tuple[int, int, int | None]] = []
    for r in sorted(repeated, key=lambda r: (r["start"], -r["n_words"], r["first_doc_id"] is not None, r["first_doc_id"])):
        start, end = r["start"], r["start"] + r["n_words"]
        if passages and start <= passages[-1][1]:
            passages[-1] = (passages[-1][0], max(end, passages[-1][1]), passages[-1][2])
        else:
            passages.append((start, end, r["first_doc_id"]))
    return [p for p in passages if p[1] - p[0] >= min_words]


def skip_first(words: list[str], first: int, stop: int, min_words: int) -> int:
    """Where a passage begins once the runs that it repeats itself are left whole.

    If the run at ``first`` began a few words earlier too, the text goes round in a
    loop there, and the runs before ``first``, which reach into the passage, are
    the first of their kind.
    """
    run = words[first : first + min_words]
    period = next((d for d in range(1, min(min_words, first + 1)) if words[first - d : first - d + min_words] == run), 0)
    if not period:
        return first
    end = first + min_words
    while end < min(stop, first + min_words + period) and words[end] == words[end - period]:
        end += 1
    return min(first + min_words - 1, end - period)


def leave_pieces(text: str, words: list[tuple[int, int]], first: int, stop: int, min_words: int) -> tuple[int, int]:
    """The passage without a few words of a partly repeated line at either end, if it has enough words without them."""
    broken = [i == 0 or i == len(words) or "\n" in text[words[i - 1][1] : words[i][0]] for i in range(first, stop + 1)]
    if not broken[-1]:
        piece = next((n for n in range(1, MIN_PIECE_WORDS) if n < len(broken) and broken[-1 - n]), 0)
        stop -= piece if stop - piece - first >= min_words else 0
    if not broken[0]:
        piece = next((n for n in range(1, MIN_PIECE_WORDS) if n < len(broken) and broken[n]), 0)
        first += piece if stop - piece - first >= min_words else 0
    return first, stop


def cut_passages(text: str, repeated: list[dict], min_words: int) -> tuple[str, list[dict]]:
    """``text`` without its repeated passages, and their places in code points.

    Whole lines go with their line break; a line that is cut in part keeps its own.
    """
    passages = join_ranges(repeated, min_words)
    words = [m.span() for m in WORD.finditer(text)] if passages else []
    lowered = [text[a:b].translate(LOWER) for a, b in words]
    kept, removed, at = [], [], 0
    for first, stop, first_doc_id in passages:
        first = skip_first(lowered, first, stop, min_words)
        if stop - first < min_words:
            continue
        first, stop = leave_pieces(text, words, first, stop, min_words)
        start, end = words[first][0], words[stop - 1][1]
        line = text.rfind("\n", 0, start) + 1
        whole = first == 0 or words[first - 1][1] <= line
        following = words[stop][0] if stop < len(words) else len(text)
        line_end = text.find("\n", end, following)
        if whole:
            start = line
        if line_end < 0:
            end = following
        else:
            end = line_end + whole
        kept.append(text[at:start])
        removed.append({"start": start, "end": end, "first_doc_id": first_doc_id})
        at = end
    return "".join([*kept, text[at:]]), removed


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS, carry: list[str] | None = None) -> DataFrame:
    """Remove from every text the passages of at least ``min_words`` words that occur earlier.

    Returns per row the struct ``row`` of the columns ``carry`` (default: all), the
    new ``text``, and ``removed``: start and end of each cut in the original
    text, in code points, and the doc_id where the passage's beginning occurs first.
    Documents are ranked by doc_id, null first. Null texts stay null. Rows equal
    in doc_id and text are one document and get equal results. An empty table
    gives no rows; any further column names are allowed.
    """
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (carry or docs.columns)]).alias("row"),
        F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc_key"),
    )
    joined = keyed.join(repeated_words(keyed.select("doc_id", "text", "doc_key"), min_words), "doc_key", "left").select("row", "text", "repeated")
    schema = T.StructType([keyed.schema["row"], T.StructField("text", T.StringType()), T.StructField("removed", T._parse_datatype_string(REMOVED))])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first_doc_id", pa.int64())]))
        for batch in slices(batches, "text"):
            pairs = zip(batch.column("text").to_pylist(), batch.column("repeated").to_pylist())
            done = [cut_passages(text, repeated, min_words) if repeated else (text, []) for text, repeated in pairs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([t for t, _ in done], pa.string()), pa.array([r for _, r in done], span)], ["row", "text", "removed"]
            )

    return joined.mapInArrow(cut, schema)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without repeated passages, all columns kept and ``n_chars`` counted anew.

    A document of which nothing but white space is left is dropped.
    """
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns]
    left = F.expr("size(removed) = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return remove_repeated_passages(docs).where(left).select(*columns)


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and what was cut."""
    return remove_repeated_passages(read_table(spark, tables, "documents"), carry=["doc_id"]).select("row.doc_id", "text", "removed")
