"""Packing tokenised documents into fixed-length training sequences.

Best fit needs only the lengths, so sequences are planned over the histogram of
piece lengths (at most one count per length), whatever the number of documents.
Documents then take the planned slots by their rank among pieces of the same
length.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.llm.text import as_bytes, release_memory, slices
from skyframe.session import materialise
from skyframe.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
# Words, and parts of words, that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
# White space beyond ASCII, and blocks of characters whose classes differ between versions of Unicode.
UNCOMMON = r"[\x1c-\x1f\x85\xa0\u0530-\u1dff\u2000-\u200a\u2028\u2029\u202f\u205f\u2070-\u20ff\u3000\ua4d0-\uabff\ud7a4-\U0010ffff]"
# Pieces that are ranked together.
RANKED_TOGETHER = 500_000


class Remembered:
    """Token ids of keys seen so far; ``encode`` gives ``keys, ids, sizes`` for a list of new ones, in any order."""

    def __init__(self, encode: Callable[[list], tuple[list, np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.index: dict = {}
        self.found = np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def ids(self, keys: list) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``keys`` one after the other, and how many each has."""
        if len(self.index) > REMEMBERED:
            self.clear()
        at = np.fromiter(map(self.index.get, keys, repeat(-1)), np.int64, len(keys))
        unknown = np.flatnonzero(at < 0).tolist()
        if unknown:
            new, ids, sizes = self.encode(list({keys[i] for i in unknown}))
            self.index.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
            self.starts = np.append(self.starts, len(self.found) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.found = np.append(self.found, ids)
            at[unknown] = [self.index[keys[i]] for i in unknown]
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        return self.found[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes


class WordEncoder:
    """Token ids of texts, encoding each distinct word once, and each distinct part of words once.

    Holds for tokenizers that drop white space, split the rest by a pattern and
    mark the last token of every part with a suffix.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        config = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unusual = re.compile("|".join([UNCOMMON, *special]))
        self.pattern = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        # Takes parts that are normalised and split already.
        self.part_tokenizer = Tokenizer.from_str(tokenizer_json)
        self.part_tokenizer.normalizer = normalizers.Sequence([])
        self.part_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        suffix = config["model"]["end_of_word_suffix"]
        self.is_last = np.array([self.tokenizer.id_to_token(i).endswith(suffix) for i in range(self.tokenizer.get_vocab_size())])
        self.parts, self.words = Remembered(self.encode_parts), Remembered(self.encode_words)

    def encode_parts(self, parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        parts = [part for part in parts if part != " "]
        ids = np.array(self.part_tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, np.uint32)
        # The space stands for the end of a word and has no ids.
        return [*parts, " "], ids, np.append(np.diff(np.flatnonzero(self.is_last[ids]), prepend=-1), 0)

    def encode_words(self, words: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        text = b" ".join(words)
        whole = []  # words that the pattern may split otherwise than the tokenizer does
        if self.unusual.search(text.decode("utf-8", "replace")):
            whole = [w for w in words if self.unusual.search(w.decode("utf-8", "replace"))]
            words = list(set(words).difference(whole))
            text = b" ".join(words)
        parts = self.pattern.findall(self.tokenizer.normalizer.normalize_str(text.decode("utf-8", "replace")) + " ") if words else []
        ids, sizes = self.parts.ids(parts)
        word_ends = np.cumsum(sizes)[[i for i, part in enumerate(parts) if part == " "]]
        texts = [w.decode("utf-8", "replace") for w in whole]
        alone = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.append(ids, np.array([*chain.from_iterable(alone)], np.uint32))
        return [*words, *whole], ids, np.append(np.diff(word_ends, prepend=0), [len(a) for a in alone]).astype(np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, each text closed by the end id, and the number of ids of each text."""
        split = [text.split() for text in texts]
        ids, sizes = self.words.ids(list(chain.from_iterable(split)))
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([len(s) for s in split])]
        return np.insert(ids, ends, END_ID), np.diff(ends, prepend=0) + 1


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs, so that they share its words."""
    return WordEncoder(tokenizer_json)


def tokenise(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``: the piece's number from 0, the
    ids before it in its document, its number of ids, and the ids as
    little-endian unsigned 32-bit integers. Every document ends in id 0, so a
    null or empty text gives one piece of length 1. Only documents longer than
    ``capacity`` are cut. Other columns are left out; repeated rows each give
    their own pieces; an empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = word_encoder(tokenizer_json)
        for batch in slices(batches, "text"):
            ids, sizes = encoder.encode(as_bytes(batch.column("text")).to_pylist())
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            ends = np.append(0, np.cumsum(length)).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))]),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over counts of pieces by length.

    Sequences filled alike are handled as one run of consecutive numbers. A row
    ``(length, rank, n, sequence, offset)`` says that the ``n`` pieces of that
    length from ``rank`` on go, one each, to the ``n`` sequences from
    ``sequence`` on, at ``offset``.
    """
    plan = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room -> (first sequence, how many)
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = next((r for r in range(length, capacity + 1) if open_runs[r]), None)
            if room is None:
                each = capacity // length
                room, n = capacity, max(1, left // each)
                open_runs[room].append((opened, n))
                opened += n
            first, n = open_runs[room].pop()
            used = min(n, left)
            if used < n:
                open_runs[room].append((first + used, n - used))
            plan.append((length, rank, used, first, capacity - room))
            if room > length:
                open_runs[room - length].append((first, used))
            rank, left = rank + used, left - used
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a place in as few sequences of ``capacity`` tokens as best fit finds.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``. Returns its
    columns with ``sequence_id`` and ``offset``: places in a sequence are
    gapless from 0. The pieces are written once, so that ranks stay the same if
    an executor is lost. Columns with these two names are replaced.
    """
    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    fields = pieces.schema.fields
    # The caller's columns travel as one, so that their names can't clash with those used here.
    pieces = materialise(pieces.select(F.struct("*").alias("piece"), "length", F.monotonically_increasing_id().alias("row")), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)

    # Ranks within a length: numbered within groups of bounded size, after the pieces of the groups before.
    groups = max(1, sum(counts.values()) // RANKED_TOGETHER)
    keyed = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    before = (
        keyed.groupBy("length", "group").count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count"))
        .drop("count")
    )
    place = F.row_number().over(Window.partitionBy("length", "group").orderBy("row"))
    ranked = keyed.withColumn("place", place).join(before, ["length", "group"])
    ranked = ranked.select("piece", "length", (F.col("before") + F.col("place") - 1).alias("rank"))

    def take_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder.cache_clear()  # tokenising is over, so the words that this worker remembers can go
        release_memory()
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = plan[np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.column("piece").flatten(), pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])],
                schema.names,
            )

    schema = T.StructType([*fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(take_slots, schema) if len(plan) else spark.createDataFrame([], schema)


def word_tokenizer() -> str:
    """The lower-casing word tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document's tokens go, with a checksum of each piece's ids."""
    pieces = tokenise(read_table(spark, tables, "documents"), word_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
