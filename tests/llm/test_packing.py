"""Packing: ids equal the tokenizer's, nothing is lost, sequences are full and gapless."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyframe.llm.packing import pack, plan_sequences, tokenise, word_encoder, word_tokenizer

# Made-up texts: null, empty, white space only, special-token strings, combining marks, long and repeated rows.
TEXTS = [None, "", " \n\t", "The cat, the CAT's hat.", "a<|endoftext|>b <|ENDOFTEXT|>", "Été  x y \x1cz 12 3",
         "word " * 700, "Zwölf Boxkämpfer! " * 400, "same text", "same text"]


def documents(spark):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, length string, offset int")


def test_pieces_hold_the_tokenizers_ids(spark):
    rows = tokenise(documents(spark), word_tokenizer(), capacity=512).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    for i, text in enumerate(TEXTS):
        mine = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in mine), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in mine] == [512 * r.piece for r in mine]
        assert all(r.length == 512 for r in mine[:-1]) and sum(r.length for r in mine) == len(ids)


def test_characters_of_all_kinds_give_the_tokenizers_ids():
    encoder, tokenizer = word_encoder(Path(word_tokenizer()).read_text("utf-8")), Tokenizer.from_file(word_tokenizer())
    codes = [c for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{chr(c)}B {chr(c)}1'{chr(c)}" for c in codes[i : i + 100]) for i in range(0, len(codes), 100)]
    for part in (texts[::2], texts[1::2], texts[:50]):  # later calls meet words and parts that are remembered
        ids, sizes = encoder.encode([text.encode() for text in part])
        expected = [[*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in part]
        assert [ids.tolist() for ids in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_sequences_are_gapless_and_few(spark):
    lengths = [64, 64, 1, 63, 40, 20, 4, 33, 31, 32, 32, 50, 14, 64] * 30
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long").repartition(5)
    rows = pack(pieces, capacity=64).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len({r.sequence_id for r in rows}) == sum(lengths) // 64


def test_plan_gives_each_piece_one_slot():
    counts = {7: 100, 3: 55, 2: 1, 10: 4, 6: 33, 4: 9}
    plan = plan_sequences(counts, 10)
    for length, n in counts.items():
        ranks = [r for le, first, k, _, _ in plan if le == length for r in range(first, first + k)]
        assert sorted(ranks) == list(range(n))


def best_fit(lengths: list[int], capacity: int) -> int:
    """Number of sequences if each piece, longest first, goes where the least room is left."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - n)
    return len(rooms)


def test_plan_needs_no_more_sequences_than_single_pieces():
    rng = random.Random(3)
    for _ in range(40):
        lengths = [min(100, 1 + int(rng.expovariate(1 / rng.choice([5, 30, 60])))) for _ in range(300)]
        plan = plan_sequences(Counter(lengths), 100)
        assert max(first + n for _, _, n, first, _ in plan) <= best_fit(lengths, 100) + 1


def test_columns_keep_their_values_whatever_their_names(spark):
    names = ["length", "row", "group", "place", "before", "rank", "piece", "_row"]
    values = [(5, *range(i, i + 7)) for i in range(20)]
    packed = pack(spark.createDataFrame(values, names), capacity=10)
    assert packed.columns == [*names, "sequence_id", "offset"]
    assert sorted(tuple(r)[:-2] for r in packed.collect()) == values


def test_empty_table(spark):
    pieces = tokenise(documents(spark).where(F.lit(False)), word_tokenizer())
    assert pack(pieces).columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    assert pack(pieces).count() == 0
