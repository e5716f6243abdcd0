"""The lattice sums all segmentations, probabilities add up to one, and unseen text is scored better than by word counts and spelling."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from skyframe.llm.subword_likelihood import Lattice, held_out_likelihood, score_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_lattice_sums_all_segmentations():
    shares = {"a": 0.1, "b": 0.2, "ab": 0.15, "a</w>": 0.2, "b</w>": 0.05, "ab</w>": 0.3}
    lattice = Lattice({p: math.log(s) for p, s in shares.items()})

    def slow(word: str) -> float:
        cuts = lambda w: [[w + "</w>"]] + [[w[:i], *rest] for i in range(1, len(w)) for rest in cuts(w[i:])]
        return sum(math.prod(shares.get(p, 0) for p in pieces) for pieces in cuts(word))

    words = ["".join(w) for n in range(1, 11) for w in product("ab", repeat=n)]
    for word in words:
        assert math.exp(lattice.log_probability(word, 0.0, -math.inf)) == pytest.approx(slow(word))
    assert 0.9 < sum(map(slow, words)) < 1
    assert math.exp(lattice.log_probability("ab", math.log(0.5), math.log(0.25))) == pytest.approx(0.5 * slow("ab") + 0.25)


def test_counts_and_base_score(spark):
    texts = [None, "", "The the\tcat", "the Dog É", "unseen cat", "the the", "x" * 3000]  # made up
    docs = spark.createDataFrame([(i, t, i < 4, "x") for i, t in enumerate(texts)], "doc_id long, text string, learn boolean, word string").repartition(3)
    rows = {r.doc_id: r for r in score_documents(docs, F.col("learn"), TOKENIZER).collect()}
    split = [[*(t or "").replace("T", "t").replace("D", "d").split(), None] for t in texts]
    known = Counter(w for words in split[:4] for w in words)
    total = sum(known.values())
    for i, words in enumerate(split):
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in known for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in words))
        assert -math.inf < r.score < 0
    assert score_documents(docs.where(F.lit(False)), F.col("learn"), TOKENIZER).count() == 0
    assert score_documents(docs, F.lit(None).cast("boolean"), TOKENIZER).count() == len(texts)


def test_held_out_documents(spark):
    """Counts plus one give every unseen word the same share, so for a fair rival it is spelled out byte by byte."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = {r.doc_id: (r.text or "").encode().lower().split() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    scores = held_out_likelihood(spark, folder).collect()
    known = {w for r in scores if not r.held_out for w in docs[r.doc_id]}
    letters = Counter(b for w in known for b in [*w, 0])
    spelled = lambda w: sum(math.log10(letters.get(b, 1) / sum(letters.values())) for b in [*w, 0])
    held_out = [r for r in scores if r.held_out]
    rival = sum(r.base_score + sum(spelled(w) for w in docs[r.doc_id] if w not in known) for r in held_out)
    assert 100 < len(held_out) < 200
    assert sum(r.score for r in held_out) > 0.95 * rival
