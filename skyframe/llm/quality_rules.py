"""Quality rules: two fixed limits, then boosted trees over statistics of each document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.llm.boosted_trees import Trees, fit_trees
from skyframe.llm.text import SPACES, as_bytes, hash_shingles, hash_words, mix, slices
from skyframe.sources.tables import read_table

# At most so many labelled documents are read to fit the trees.
LABELLED_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "symbols", "duplicate_lines", "repeated_words", "word_length", "capitals", "digits", "marks", "distinct_words"]
# More symbols, repeated lines or repeated words never make a document better.
FALLING = [FEATURES.index(f) for f in ("symbols", "duplicate_lines", "repeated_words")]


def _byte_class(members: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOL, _CAPITAL, _DIGIT = _byte_class(SYMBOLS), _byte_class(range(65, 91)), _byte_class(range(48, 58))
_MARK = _byte_class(b"!?;:\"'()[]{}=+/\\~^_@")
_CHARACTER = _byte_class(b for b in range(256) if b & 0xC0 != 0x80 and b not in SPACES)  # first bytes of code points


def measure(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts (``COUNTS``) and features (``FEATURES``) of every text."""
    texts, n = as_bytes(column), len(column)
    words = hash_words(column)
    n_words = np.bincount(words.row, minlength=n)
    runs, row, first = hash_shingles(words, 3)
    # A run found twice in a row's text covers its three words.
    key = mix(runs ^ mix(row.astype(np.uint64)))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    found = first[order[np.append(same, False) | np.append(False, same)]] if len(order) else first
    covered = np.zeros(len(words.row) + 3, bool)
    for j in range(3):
        covered[found + j] = True
    n_repeated = np.bincount(words.row[covered[: len(words.row)]], minlength=n)
    word_key = np.unique(mix(words.hash ^ mix(words.row.astype(np.uint64))), return_index=True)[1]
    n_distinct = np.bincount(words.row[word_key], minlength=n)
    classes, n_lines, n_duplicates = np.zeros((5, n), np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i, text in enumerate(texts.to_pylist()):
        lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
        n_lines[i], n_duplicates[i] = len(lines), len(lines) - len(set(lines))
        frequency = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        classes[:, i] = [frequency[c].sum() for c in (_CHARACTER, _SYMBOL, _CAPITAL, _DIGIT, _MARK)]
    chars, symbols, capitals, digits, marks = classes
    size, count = np.maximum(chars, 1), np.maximum(n_words, 1)
    features = [np.log1p(n_words), symbols / size, n_duplicates / np.maximum(n_lines, 1), n_repeated / count, chars / count,
                capitals / size, digits / size, marks / size, n_distinct / count]
    return np.stack([n_words, chars, symbols, n_duplicates, n_repeated]), np.stack(features, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Trees:
    """Fit the trees on at most ``rows`` labelled documents, the first in the order of a hash of their ids.

    Labels that are null or of null ids are left out; without labels every document passes the trees.
    """
    labelled = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    sample = labelled.orderBy(F.xxhash64("doc_id"), "quality").limit(rows)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = np.column_stack([measure(batch.column("text"))[1], batch.column("quality").to_numpy()])
            yield pa.RecordBatch.from_arrays([pa.array(list(values))], ["values"])

    # The sample's size is bounded by ``rows``, so it is sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("double"))
    found = [r[0] for r in texts.mapInArrow(features, "values array<double>").collect()]
    data = np.array(sorted(found)).reshape(-1, len(FEATURES) + 1)
    return fit_trees(data[:, :-1], data[:, -1], FALLING)


def judge_quality(docs: DataFrame, trees: Trees, carry: list[str]) -> DataFrame:
    """Judge every document; returns the columns ``carry`` in a struct ``row``, with the counts and verdicts.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    runs of three. ``kept``: not so, and more likely good than bad by the trees.
    Null, empty and blank texts have all counts 0 and fail. Repeated rows get
    equal verdicts; an empty table gives no rows; any column names are allowed.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, features = measure(batch.column("text"))
            failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])
            kept = ~failed & (trees.score(features) >= 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, counts), pa.array(failed), pa.array(kept)], ["row", *COUNTS, "base_failed", "kept"]
            )

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), "text")
    fields = [rows.schema["row"], *[T.StructField(c, T.LongType()) for c in COUNTS]]
    return rows.mapInArrow(judge, T.StructType([*fields, T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    return judge_quality(docs, fit_quality(docs, labels), docs.columns).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document, by trees fitted on the labelled ones."""
    docs = read_table(spark, tables, "documents")
    trees = fit_quality(docs, read_table(spark, tables, "labels"))
    return judge_quality(docs, trees, ["doc_id"]).select("row.doc_id", *COUNTS, "base_failed", "kept")
