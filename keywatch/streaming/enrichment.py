"""Streaming enrichment: posts arriving in an append-only folder are tagged
with the lexicon fixed at start-up, and each micro-batch is merged into the
enriched table, replacing every earlier row of a re-enriched post.

The enriched table is stored partitioned by ``event_date`` (the UTC date of
the post) so a micro-batch rewrites only the dates it touches.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keywatch.functions.keywords import lexicon_entries
from keywatch.operators.enrichment import ENRICHED_COLUMNS, enrich
from keywatch.schemas import POST_SCHEMA
from keywatch.sources.store import create_or_upsert, write_partitioned
from keywatch.streaming.common import read_file_stream, run_to_end, start_batches

log = logging.getLogger(__name__)

VERSION_COLUMN = "load_seq"


def enriched_stream(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Enrichment of a post stream with the lexicon collected once, now, so
    it stays fixed for the life of the query.

    A ``load_seq`` column, when present, is carried through so that a
    micro-batch can keep only the newest version of each post.
    """
    entries = lexicon_entries(lexicon)
    carry = (VERSION_COLUMN,) if VERSION_COLUMN in posts.columns else ()
    return enrich(posts, lexicon, keep_benign=True, entries=entries, carry=carry)


def newest_versions(batch: DataFrame) -> DataFrame:
    """Within one micro-batch, keep only rows of the newest version of each post."""
    if VERSION_COLUMN not in batch.columns:
        return batch
    # A window reads the batch once; joining it to its own maxima would match every post twice.
    newest = F.max(VERSION_COLUMN).over(Window.partitionBy("id"))
    return (
        batch.withColumn("_newest", newest)
        .where(F.col(VERSION_COLUMN) == F.col("_newest"))
        .drop("_newest", VERSION_COLUMN)
    )


def seed_enriched_table(enriched: DataFrame, table_path: str) -> None:
    """Start an enriched table from stored enrichment rows."""
    write_partitioned(
        enriched.select(*ENRICHED_COLUMNS).withColumn("event_date", F.to_date("created_at_utc")),
        table_path,
    )


def enrichment_sink(table_path: str, staging_dir: str):
    """The per-micro-batch writer: count, then create or merge on id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = newest_versions(batch).select(*ENRICHED_COLUMNS).withColumn(
            "event_date", F.to_date("created_at_utc")
        )
        result = create_or_upsert(
            spark, table_path, rows, f"{staging_dir}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        )
        log.info("enrichment batch %d: %d rows", batch_id, result["rows"])

    return write_batch


def read_enriched_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*ENRICHED_COLUMNS)


def run_enrichment(spark: SparkSession, posts_path: str, table_path: str, checkpoint: str,
                   lexicon: DataFrame, staging_dir: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None, sink=None, schema=POST_SCHEMA):
    """Start the enrichment stream from ``posts_path`` into ``table_path``.

    ``sink`` defaults to :func:`enrichment_sink`; returns the query, which
    has finished when ``available_now`` is set.
    """
    posts = read_file_stream(spark, posts_path, schema, max_files_per_trigger)
    stream = enriched_stream(posts, lexicon)
    query = start_batches(
        stream, sink or enrichment_sink(table_path, staging_dir), checkpoint,
        available_now=available_now,
    )
    if available_now:
        run_to_end(query)
    return query

