"""The stages keep the documents' columns, and their decisions show in the packed result."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skyframe.llm.packing import word_tokenizer


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[0] // 2
    rows = corpus_pipeline.run(spark, folder).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    kept = docs.collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in kept}
    for doc in kept[:50]:
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in rows if r.doc_id == doc.doc_id), "<u4").tolist()
        assert ids == tokenizer.encode(doc.text, add_special_tokens=False).ids + [0]


def test_odd_documents_pass_every_stage(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    null = [F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema]
    clashing = ["row", "node", "removed", "dropped_id", "component"]
    docs = docs.union(docs).union(docs.limit(3).select(*null)).withColumns({name: F.lit("mine") for name in clashing})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.schema.names == docs.columns
        assert all(r[name] == "mine" for r in left.collect() for name in clashing)
        assert stage(spark, docs.where(F.lit(False)), folder).count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).groupBy("doc_id").count()
    assert packed.count() == docs.select("doc_id").distinct().count()
