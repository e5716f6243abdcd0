"""SentencePiece encoding and decoding of whole columns by suffix-array matching.

The distinct words of a batch are written into one text, whose suffixes are
sorted. A binary search then finds all occurrences of a vocabulary piece at
once. Each occurrence is an edge of the lattice of segmentations; edges are sorted
by position and relaxed from left to right.

The model merges pairs by rank (byte-pair encoding). There, a segmentation is the
model's own exactly if every two neighbouring pieces are what the model makes of
their joint text. So relaxing keeps, for every position, the one edge that fits
the piece before it, and the result equals the library's encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.text import as_bytes, slices
from skyframe.sources.tables import read_table

# Words and neighbouring pieces that a worker remembers before it starts afresh.
REMEMBERED = 200_000
# Bytes of text encoded at once; larger slices save little time and leave a worker with more memory.
ENCODED_BYTES = 512 << 10
SPACE_MARK = "▁"
UNKNOWN = -1


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Pieces:
    """A byte-pair SentencePiece model and what it has encoded so far."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        proto.normalizer_spec.add_dummy_prefix = False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        n = self.library.get_piece_size()
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
        self.names = [self.library.id_to_piece(i) for i in range(n)]
        self.ids = np.array([i for i in range(n) if not special(i)])
        surfaces = [self.names[i].replace(SPACE_MARK, " ").encode() for i in self.ids]
        self.sizes = np.array([len(s) for s in surfaces])
        self.width = int(self.sizes.max())
        self.low = np.array(surfaces, f"S{self.width}")
        self.high = np.array([s.ljust(self.width, b"\xff") for s in surfaces], f"S{self.width}")
        self.first_byte = self.library.piece_to_id("<0x00>")
        # What each id decodes to.
        texts = [bytes([i - self.first_byte]) if self.library.is_byte(i) else b"" if special(i) else self.names[i].replace(SPACE_MARK, " ").encode() for i in range(n)]
        self.decoded = np.frombuffer(b"".join(texts), np.uint8)
        self.decoded_sizes = np.array([len(t) for t in texts])
        self.decoded_starts = np.cumsum(self.decoded_sizes) - self.decoded_sizes
        # No piece goes on with a space after another character, and none holds a line break.
        self.words = re.compile(rb" *[^ \n]+|\n| +")
        self.fits: dict[int, bool] = {}
        self.clear()

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.found, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def neighbours_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the model makes exactly ``left, right`` of their joint text; an unknown left side only needs ``right`` itself."""
        keys, back = np.unique((left + 1) * len(self.names) + right, return_inverse=True)
        if new := [k for k in keys.tolist() if k not in self.fits]:
            pairs = [[k // len(self.names) - 1, k % len(self.names)] for k in new]
            pairs = [pair if pair[0] != UNKNOWN else pair[1:] for pair in pairs]
            encoded = self.library.encode(["".join([self.names[i] for i in pair]) for pair in pairs], num_threads=1)
            self.fits.update(zip(new, map(list.__eq__, encoded, pairs)))
        return np.fromiter(map(self.fits.__getitem__, keys.tolist()), bool, len(keys))[back]

    def match(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and id of every occurrence of every piece, by binary search among the sorted suffixes."""
        padded = np.append(text, np.full(self.width, 255, np.uint8))
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width)[: len(text)]).view(f"S{self.width}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        first = np.searchsorted(suffixes, self.low, "left")
        n = np.searchsorted(suffixes, self.high, "right") - first
        return order[ranges(first, n)], np.repeat(self.sizes, n), np.repeat(self.ids, n)

    def learn(self, words: list[bytes]) -> None:
        """Encode new words together and remember their ids."""
        text = np.frombuffer(b"\xff".join(words) + b"\xff", np.uint8)
        ends = np.flatnonzero(text == 255)
        begins = np.append(0, ends[:-1] + 1)
        start, size, piece = self.match(text)
        # Characters without a piece of their own become bytes; they join nothing.
        heads = np.flatnonzero((text & 0xC0) != 0x80)
        heads = np.append(heads, len(text))
        length = np.diff(heads)
        single = np.zeros(len(text), np.int64)
        single[heads[:-1]] = length
        has_piece = np.zeros(len(text), bool)
        has_piece[start[size == single[start]]] = True
        lone = ~has_piece[heads[:-1]] & (text[heads[:-1]] != 255)
        start, size = np.append(start, heads[:-1][lone]), np.append(size, length[lone])
        piece = np.append(piece, np.full(lone.sum(), UNKNOWN))

        word_start = np.repeat(begins, ends - begins + 1)
        end = start + size
        depth = end - word_start[start]
        order = np.argsort(depth, kind="stable")
        start, end, piece, depth = start[order], end[order], piece[order], depth[order]
        last, before = np.full(len(text) + 1, UNKNOWN), np.zeros(len(text) + 1, np.int64)
        for group in np.split(np.arange(len(depth)), np.flatnonzero(np.diff(depth)) + 1) if len(depth) else []:
            unknown = piece[group] == UNKNOWN
            fits = unknown.copy()
            known = group[~unknown]
            at_start = start[known] == word_start[start[known]]
            fits[~unknown] = self.neighbours_fit(np.where(at_start, UNKNOWN, last[start[known]]), piece[known])
            chosen = group[fits]
            last[end[chosen]], before[end[chosen]] = piece[chosen], start[chosen]

        used, at = np.zeros(len(text) + 1, bool), ends
        while len(at):  # walk all words back from their ends
            used[at] = True
            at = before[at]
            at = at[at != word_start[at]]
        stops = np.flatnonzero(used)
        n = np.where(last[stops] == UNKNOWN, stops - before[stops], 1)
        ids = np.repeat(last[stops], n)
        ids[ids == UNKNOWN] = self.first_byte + text[ranges(before[stops], n)[ids == UNKNOWN]]
        counts = np.add.reduceat(n, np.searchsorted(stops, begins, "right"))
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.starts = np.append(self.starts, len(self.found) + np.cumsum(counts) - counts)
        self.counts, self.found = np.append(self.counts, counts), np.append(self.found, ids.astype(np.int32))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has."""
        mark = SPACE_MARK.encode()
        split = [self.words.findall(b" " + text.replace(mark, b" ")) if text else [] for text in texts]
        words = list(chain.from_iterable(split))
        if len(self.index) > REMEMBERED:
            self.clear()
        if len(self.fits) > REMEMBERED:
            self.fits.clear()
        if new := list(set(words) - self.index.keys()):
            self.learn(new)
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        counts = self.counts[at]
        total = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum([len(s) for s in split]))]
        return self.found[ranges(self.starts[at], counts)], np.diff(total)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The texts of ids given one after the other."""
        sizes = self.decoded_sizes[ids]
        text = self.decoded[ranges(self.decoded_starts[ids], sizes)].tobytes()
        bounds = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))].tolist()
        return [text[a:b].removeprefix(b" ") for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    """One encoder for all tasks that a worker process runs, so that they share its words."""
    return Pieces(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids`` of every row, equal to what the library gives for the whole text.

    Null and empty texts have no ids; repeated rows get equal ids; an empty
    table gives no rows. Other columns are not used.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, counts = pieces(model).encode(as_bytes(batch.column("text")).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, text``: the texts that ids stand for; null ids give an empty text.

    Texts come back as they were, but for the space mark U+2581, which comes back as a space.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts = part.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = pieces(model).decode(part.column("ids").flatten().to_numpy(), counts)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())], ["doc_id", "ids", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of every document, and the length and SHA-1 of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_documents(encode_documents(read_table(spark, tables, "documents"), model), model)
    return decoded.select("doc_id", "ids", F.length("text").alias("decoded_chars"), F.sha1(F.encode("text", "UTF-8")).alias("decoded_sha1"))
