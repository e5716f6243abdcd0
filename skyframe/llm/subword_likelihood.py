"""Log-probability of documents under a subword lattice model.

A word's probability sums over all ways to segment it into pieces of an existing
tokenizer vocabulary, by forward recursion in log space. The vocabulary lists
pieces without probabilities, so each piece's score is its frequency in the
tokenizer's own segmentation of the distinct training words. Words seen in
training have one more way through the lattice: an edge over the whole word,
weighted by its count. Its discount, as in absolute discounting, goes to the
segmentations, so that all probabilities add up to one.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, inf, log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.text import as_bytes, slices
from skyframe.session import materialise
from skyframe.sources.tables import read_table

# Documents that share one look-up of their words.
BLOCK_ROWS = 4096
WORD_END = "</w>"


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_CHARACTERS = dict(enumerate(byte_characters()))


def spell(word: bytes) -> str:
    """A word in the vocabulary's characters, one per byte."""
    return word.decode("latin-1").translate(_CHARACTERS)


class Lattice:
    """Scores of vocabulary pieces: those inside a word and those that end it."""

    def __init__(self, scores: dict[str, float]):
        self.ending = {p.removesuffix(WORD_END): s for p, s in scores.items() if p.endswith(WORD_END)}
        self.inside = {p: s for p, s in scores.items() if not p.endswith(WORD_END)}
        self.longest = max(map(len, [*self.ending, *self.inside]))

    def log_probability(self, word: str, back_off: float, whole: float) -> float:
        """Natural log of a word's probability: ``back_off`` weights the pieces, ``whole`` the edge over the word (-inf: none)."""
        forward, n = [back_off], len(word)
        for end in range(1, n + 1):
            pieces = self.ending if end == n else self.inside
            start = max(0, end - self.longest)
            paths = [forward[at] + pieces[piece] for at in range(start, end) if (piece := word[at:end]) in pieces]
            if end == n:
                paths.append(whole)
            top = max(paths)
            forward.append(top + log(sum([exp(p - top) for p in paths])))
        return forward[n]


def count_words(blocks: DataFrame) -> DataFrame:
    """``word, count, blocks``: every distinct word, its count in training rows, and the blocks of rows that use it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            words = list(used)
            counts = [known[w] for w in words]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64()), pa.array([block] * len(words), pa.int64())], ["word", "n", "block"])

        block, known, used = None, Counter(), set()
        for batch in slices(batches, "text"):
            texts = as_bytes(batch.column("text")).to_pylist()
            for here, training, text in zip(batch.column("block").to_pylist(), batch.column("training").to_pylist(), texts):
                if here != block:
                    if used:
                        yield rows()
                    block, known, used = here, Counter(), set()
                words = text.lower().split()
                used.update(words)
                if training:
                    known.update(words)
        if used:
            yield rows()

    found = blocks.select("text", "training", "block").mapInArrow(count, "word binary, n long, block long")
    return found.groupBy("word").agg(F.sum("n").alias("count"), F.collect_set("block").alias("blocks"))


def fit_pieces(words: DataFrame, tokenizer_json: str) -> Lattice:
    """Score each piece by its share among the pieces of the distinct training words.

    Half a count is added to every piece, so that none is impossible. Only one
    count per piece of the vocabulary reaches the driver.
    """
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]

    def segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        model, counts = Tokenizer.from_str(tokenizer_json).model, np.zeros(max(vocabulary.values()) + 1, np.int64)
        for batch in batches:
            ids = [token.id for word in batch.column("word").to_pylist() for token in model.tokenize(spell(word))]
            counts += np.bincount(np.array(ids, np.int64), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["piece", "n"])

    pieces = words.where("count > 0").select("word").mapInArrow(segment, "piece long, n long")
    counts = dict(pieces.groupBy("piece").agg(F.sum("n")).collect())
    total = sum(counts.values()) + len(vocabulary) / 2
    return Lattice({piece: log((counts.get(i, 0) + 0.5) / total) for piece, i in vocabulary.items()})


def score_documents(docs: DataFrame, training: Column, tokenizer_path: str) -> DataFrame:
    """Score every document, learning from the rows where ``training`` is true.

    A document's tokens are its words, A-Z lower-cased, and one end. Returns per
    row ``doc_id, training, n_tokens, n_known`` (tokens that training has),
    ``train_tokens`` (their number in training), ``base_score`` (log10 probability
    by counts plus one, unseen tokens taken as one more kind) and ``score`` (log10 probability by the lattice
    model). Null and empty texts hold just the end. Rows where ``training`` is
    null are not learnt from; repeated rows count each time. Without training
    rows all pieces are equally likely. An empty table gives no rows; other
    columns are not used.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    rows = materialise(rows.withColumn("block", F.monotonically_increasing_id()), "texts")
    rows = rows.withColumn("block", F.floor(F.col("block") / BLOCK_ROWS))
    words = materialise(count_words(rows), "words")
    ends = rows.where("training").count()
    n, distinct, once, twice = (
        x or 0 for x in words.where("count > 0").agg(F.sum("count"), F.count("word"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    )
    discount = min(0.9, once / (once + 2 * twice)) if once else 0.5
    tokens, kinds = n + ends, distinct + (ends > 0)
    # One more count each for unseen words and for the end keeps both possible.
    back_off, log_all = log((discount * distinct + 1) / (tokens + 2)), log(tokens + 2)
    lattice = fit_pieces(words, tokenizer_json)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                lattice.log_probability(spell(word), back_off, log(count - discount) - log_all if count else -inf) / log(10)
                for word, count in zip(batch.column("word").to_pylist(), batch.column("count").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "log_p"])

    scored = words.mapInArrow(score, "word binary, count long, blocks array<long>, log_p double")
    end_base, end_score = log10((ends + 1) / (tokens + kinds + 1)), log10((ends + 1) / (tokens + 2))

    def add_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        index = {word: i for i, word in enumerate(known["word"].to_pylist())}
        counts, log_p = known["count"].to_numpy(), known["log_p"].to_numpy()
        base = np.log10((counts + 1) / (tokens + kinds + 1))
        found = []
        for column in texts["text"].chunks:
            for text in as_bytes(column):
                at = np.array([index[w] for w in text.as_py().lower().split()], np.int64)
                found.append((len(at) + 1, int((counts[at] > 0).sum()) + (ends > 0), tokens, base[at].sum() + end_base, log_p[at].sum() + end_score))
        types = [pa.int64()] * 3 + [pa.float64()] * 2
        columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
        return pa.table([texts["doc_id"], texts["training"], *columns], ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    by_block = scored.select(F.explode("blocks").alias("block"), "word", "count", "log_p").groupBy("block")
    return rows.groupBy("block").cogroup(by_block).applyInArrow(add_up, schema)


def held_out_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents by a model that never saw a seventh of them, picked by a checksum of the id."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_documents(docs, ~held_out, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
