"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables)``, works on all documents that the one
before kept, and returns them with their columns; the last returns token pieces
with their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe.llm.jaccard_join import drop_similar_documents
from skyframe.llm.packing import pack, tokenise, word_tokenizer
from skyframe.llm.passages import drop_repeated_passages
from skyframe.llm.quality_rules import keep_good_documents
from skyframe.session import materialise
from skyframe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, read_table(spark, tables, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_similar_documents(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences."""
    return pack(tokenise(docs, word_tokenizer()))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeats),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; what each returns is written as Parquet and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
