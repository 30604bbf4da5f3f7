"""Prepare a corpus for training: reject, clean, de-duplicate, decontaminate, tokenise.

Every stage takes ``(spark, docs, base_dir)`` and works on all documents that the
one before it kept.  Between stages the documents are written as Parquet under
the shared checkpoint folder, so a stage never repeats the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm import byte_bpe, decontamination, line_dedup, quality_rules, similarity_join
from paxflow.llm.columns import read_texts, written


def reject_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judged_documents(docs).where("kept").select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that others hold too; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_repeated_lines(docs).select("doc.*", "kept_text")
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    return cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).drop("kept_text")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: texts that share 80% of their five-word sequences."""
    return similarity_join.one_per_group(docs, n=5, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.leaked_items(docs, read_texts(spark, base_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's id, language and source with its token ids."""
    ranks = byte_bpe.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = byte_bpe.encoded(docs, ranks, carry=["doc_id", "lang", "source"])
    return tokens.select("doc.*", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", reject_poor_texts),
    ("line_dedup", remove_repeated_lines),
    ("near_copies", keep_one_near_copy),
    ("decontamination", remove_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token ids of every document of ``<base_dir>/documents.parquet`` that all stages keep."""
    docs = read_texts(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name)
    return docs
