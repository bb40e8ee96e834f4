"""Landed raw chunks: one UTF-8 JSON array of post records per listing page.

Chunks are written as one text file per page, in a folder per
(crawl_id, page), so pages never overwrite each other and a page without
records writes nothing. Reading them back uses Spark's multi-line JSON
source with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keywatch.functions.times import parse_iso_instant
from keywatch.schemas import CHUNK_ELEMENT_SCHEMA, POST_FIELDS

# created_at_utc is written as ISO 8601 UTC text with microseconds.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
PAGE_KEYS = ["source", "feed", "crawl_id", "page"]


def chunk_arrays(traced: DataFrame) -> DataFrame:
    """One row per listing page with records: its keys, ``n_records`` and
    ``chunk``, the JSON array text in listing order.

    A group is one listing page, whose size the source's page limit bounds.
    """
    element = F.struct(
        *[
            (
                F.date_format("created_at_utc", ISO_UTC_FORMAT).alias("created_at_utc")
                if name == "created_at_utc"
                else F.col(name)
            )
            for name in POST_FIELDS
        ]
    )
    grouped = traced.groupBy(*PAGE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct(F.col("pos").alias("_pos"), element.alias("_rec")))).alias("_items"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return grouped.select(
        *PAGE_KEYS,
        "n_records",
        F.to_json(
            F.transform("_items", lambda item: item["_rec"]), {"ignoreNullFields": "false"}
        ).alias("chunk"),
    )


def write_raw_chunks(traced: DataFrame, path: str) -> DataFrame:
    """Write one JSON array file per listing page under ``path`` and return
    the page summary (source, feed, crawl_id, page, n_records).

    The arrays are computed once and kept as a Parquet table next to the
    chunks, which also records what each chunk holds.
    """
    spark = traced.sparkSession
    chunk_arrays(traced).write.parquet(f"{path}/pages")
    pages = spark.read.parquet(f"{path}/pages")
    (
        pages.repartition("crawl_id", "page")
        .select("crawl_id", "page", "chunk")
        .write.partitionBy("crawl_id", "page")
        .text(f"{path}/chunks")
    )
    return pages.drop("chunk")


def read_raw_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Landed chunk elements with text times, plus ``chunk_file``."""
    return (
        spark.read.schema(CHUNK_ELEMENT_SCHEMA)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .json(f"{path}/chunks")
        .withColumn("chunk_file", F.col("_metadata.file_path"))
    )


def read_landed_json(spark: SparkSession, glob: str) -> DataFrame:
    """Landed JSON array files (one array of post records per file) with a
    declared schema, ``chunk_file`` and ``corrupt``.

    A truncated file cannot be parsed; Spark keeps it as one row whose post
    fields are all null, flagged ``corrupt`` here rather than silently
    dropped later with the incomplete records.
    """
    schema = CHUNK_ELEMENT_SCHEMA.add("_corrupt_record", "string")
    rows = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(glob)
    )
    return rows.select(
        *POST_FIELDS,
        F.col("_metadata.file_path").alias("chunk_file"),
        F.col("_corrupt_record").isNotNull().alias("corrupt"),
    )


def read_chunk_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed chunks as records with typed creation times."""
    return read_raw_chunks(spark, path).select(
        *[
            parse_iso_instant(F.col(c)).alias(c) if c == "created_at_utc" else F.col(c)
            for c in POST_FIELDS
        ]
    )
