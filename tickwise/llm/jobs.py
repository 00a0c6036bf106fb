"""The operators applied to whole tables in a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import align, bpe, chat, decontaminate, divergence, jaccard, pages, pii, quality, repeats, shards, simhash, urls


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_path() -> str:
    """The word-piece model in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document has already occurred earlier."""
    return repeats.repeats_report(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shards.shard_plan(_table(spark, tables_dir, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read turns and learnt text back from the result."""
    return chat.read_back(chat.format_conversations(conversations, vocabulary_path()))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    return jaccard.near_copies(_table(spark, tables_dir, "documents"), words=3, percent=90)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic or poor, and whether it is kept."""
    scored = quality.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "source", "lang", "p_toxic", "p_poor", quality.is_good().alias("kept"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items and words found in every document."""
    return decontaminate.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page, by rules and by the texts of the pages that share its URL template."""
    judged = pages.with_text_verdict(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return urls.judge_pages(judged)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data_report(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and the text that they decode to."""
    return bpe.token_round_trip(_table(spark, tables_dir, "documents"), vocabulary_path())


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group that it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of every source differs from the others of its language, and by which words."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align.alignment_report(_table(spark, tables_dir, "documents"), vocabulary_path(), piece_model_path())
