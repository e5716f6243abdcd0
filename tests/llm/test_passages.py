"""Repeated passages are cut once, offsets lead back to the original text, short shared lines stay."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from skyframe.llm.passages import drop_repeated_passages, remove_repeated_passages

LONG = " ".join(f"w{i}" for i in range(60))
HALVES = "\n".join([" ".join(f"a{i}" for i in range(30)), "", " ".join(f"b{i}" for i in range(25))])
# Made-up texts; the middle dot checks that offsets count code points.
TEXTS = {
    1: f"Start ·\n{LONG}\nEnd one", 2: f"Other ··\n{LONG.upper()}\nEnd two", 3: HALVES, 4: f"x\n{HALVES}\ny", 5: "End one\nshared", 6: "End one\nshared",
    7: None, 8: "", 9: LONG, 10: f"{LONG}\n{LONG}", 11: f"own\n{LONG}",
}


def test_cuts(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(3)
    rows = {r["row"].doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert {i: r.text for i, r in rows.items()} == {**TEXTS, 2: "Other ··\nEnd two", 4: "x\ny", 9: "", 10: "", 11: "own\n"}
    assert {i: [s.first_doc_id for s in r.removed] for i, r in rows.items() if r.removed} == {2: [1], 4: [3], 9: [1], 10: [1], 11: [1]}
    for i, r in rows.items():
        text, at, parts = TEXTS[i], 0, []
        for span in r.removed:
            parts, at = [*parts, text[at : span.start]], span.end
        assert text is None or "".join([*parts, text[at:]]) == r.text


def test_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(
        [(i, t, -1, "x") for i, t in TEXTS.items()] + [(None, LONG, -1, "y"), (5, TEXTS[5], -1, "x")], "doc_id long, text string, n_chars long, removed string"
    )
    left = drop_repeated_passages(docs)
    assert left.schema == docs.schema
    rows = left.collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 11]
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    assert drop_repeated_passages(docs.where(F.lit(False))).count() == 0


def brute_force(texts: list[str], min_words: int) -> list[list[str]]:
    """The words left of each one-line text if every run of words that occurs earlier is cut.

    A run that its own copies overlap stays whole, and shorter rests of a passage stay too.
    """
    seen, left = {}, []
    for text, words in enumerate(map(str.split, texts)):
        cut, whole = set(), set()
        for i in range(len(words) - min_words + 1):
            first_text, first = seen.setdefault(tuple(words[i : i + min_words]), (text, i))
            if (first_text, first) != (text, i):
                cut |= set(range(i, i + min_words))
                if first_text == text and i - first < min_words:
                    whole |= set(range(first, first + min_words))
        marks = "".join("x" if i in cut - whole else "." for i in range(len(words)))
        gone = {i for m in re.finditer("x+", marks) if len(m[0]) >= min_words for i in range(*m.span())}
        left.append([w for i, w in enumerate(words) if i not in gone])
    return left


def test_passages_inside_lines(spark):
    rng = random.Random(9)
    fresh = lambda n: [f"n{rng.randrange(10**9)}" for _ in range(n)]
    sources = [fresh(300) for _ in range(4)]
    texts = [" ".join(words) for words in sources]
    for _ in range(60):  # made-up texts that quote 45 to 120 words of the sources or of each other
        source, n = rng.choice(texts).split(), rng.randrange(45, 121)
        at = rng.randrange(max(len(source) - n, 1))
        texts.append(" ".join([*fresh(rng.randrange(40)), *source[at : at + n], *fresh(rng.randrange(40))]))
    loop = fresh(30)
    texts += [" ".join([*fresh(5), *loop * 6, *fresh(5)]), " ".join([*loop[:20], *loop * 4]), " ".join(fresh(45) * 4)]
    texts += ["ha " * 200, " ".join(["x", *["a", "b", "c"] * 17, "a", "b"]), "ho ha " * 90 + "ha " * 70]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r["row"].doc_id: r.text.split() for r in remove_repeated_passages(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts, 50)
    assert rows[texts.index("ha " * 200)] == ["ha"] * 50


def test_cut_lines_keep_their_breaks(spark):
    halves = " ".join(LONG.split()[:25]) + "\n" + " ".join(LONG.split()[25:])
    texts = [LONG, f"a {LONG}\nnext", f"{LONG} b\nnext", f"c {LONG} d", f"e {halves}\nlast"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["row"].doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert rows == {0: LONG, 1: "a \nnext", 2: "b\nnext", 3: "c d", 4: "e \nlast"}
