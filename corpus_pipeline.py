"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that
the stage before it kept, and returns a DataFrame with the columns of
``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dxlens.llm import jaccard, mixing, packing, quality, toxicity
from dxlens.llm.queries import tokenizer_file
from dxlens.llm.tables import read_table, stored

# Documents that score this much or more are left out.
TOXIC_SCORE = 0.5


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    examples = toxicity.learn_examples(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.keep_clean_documents(docs, examples, TOXIC_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jaccard.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("toxicity", drop_toxic_texts),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the last."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
