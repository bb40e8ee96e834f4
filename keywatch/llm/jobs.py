"""Runnable corpus jobs ``job(spark, tables_dir)`` over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keywatch.llm import (
    decontamination,
    embeddings,
    language,
    lines,
    mixing,
    quality,
    search,
    sharding,
    simhash,
    substrings,
    tokens,
    toxicity,
)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash.simhash_groups(_read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left when repeated passages of 20 words go."""
    return substrings.keep_first_passages(_read(spark, tables_dir, "documents")).drop("kept_text")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and which documents exceed the context length."""
    return tokens.count_tokens(_read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with target weights per source takes from each document."""
    return mixing.taken_words(_read(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds, exactly or nearly."""
    return lines.dedup_lines(_read(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.toxicity_scores(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.benchmark_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document from its text, source and language section."""
    return quality.score_quality(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by cosine similarity."""
    return embeddings.link_embeddings(_read(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document."""
    return language.identify_languages(_read(spark, tables_dir, "documents"))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document in a uniform shuffle over eight shards, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(_read(spark, tables_dir, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
