"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxlens.llm import jaccard, katz, lines, mixing, packing, quality, toxicity, url_templates, vectors, warc
from dxlens.llm.tables import in_fold, read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.quality_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lang", "source")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 2,048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    examples = toxicity.learn_examples(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return toxicity.score_documents(docs.select("doc_id", "text"), examples).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mixing.mix_sizes(mixing.sized(read_table(spark, tables_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return jaccard.linked_documents(read_table(spark, tables_dir, "documents"), 3, Fraction(9, 10))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of each document without the lines that ten documents share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs, 10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of embeddings whose cosine is at least 0.9."""
    return vectors.linked_vectors(read_table(spark, tables_dir, "embeddings"))


# The list that overrides learnt verdicts.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all page urls; a page's number in its path names the labelled
    document that it shows."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    number = F.regexp_extract("url", r"^[^?#]*/([0-9]{1,18})(?:[/.?#]|$)", 1)
    shown = pages.withColumn("number", number).selectExpr("url", "try_cast(number as long) as doc_id")
    return url_templates.judge_urls(pages, shown.join(labels, "doc_id", "left").select(
        "url", "bad"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives and read back from them."""
    files = warc.write_archive(read_table(spark, tables_dir, "pages"))
    return warc.read_archive(files, payloads=False).where("record_type != 'gap'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    return katz.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
