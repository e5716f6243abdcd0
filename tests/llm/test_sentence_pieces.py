"""Ids equal the library's, and decoding gives the texts back."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyframe.llm.sentence_pieces import Pieces, decode_documents, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=MODEL)
with open(MODEL, "rb") as _file:
    PIECES = Pieces(_file.read())
# Made-up texts.
TEXTS = [None, "", " ", "  two  spaces ", "\n\n a\n", "Hello <s> world</s> <0x0A>", "日本語とภาษา \U0001f600\x00é", "á x\ty", "ab" * 2000, "the the", "the the"]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aethions  \n.ÉéßT1<>日\U0001f600\x00"), max_size=40) | st.text(max_size=20))
def test_equals_the_library(text):
    text = text.replace("▁", "")
    ids, counts = PIECES.encode([text.encode(), b"x", text.encode()])
    assert ids[: counts[0]].tolist() == LIBRARY.encode(text)
    assert PIECES.decode(ids, counts) == [text.encode(), b"x", text.encode()]


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").limit(300).collect()] + TEXTS
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, ids string").repartition(3)
    decoded = {r.doc_id: r for r in decode_documents(encode_documents(docs, MODEL), MODEL).collect()}
    assert len(decoded) == len(rows)
    for i, text in enumerate(rows):
        assert decoded[i].ids == LIBRARY.encode(text or "") and decoded[i].text == (text or "")
    assert decode_documents(encode_documents(docs.where(F.lit(False)), MODEL), MODEL).count() == 0
