"""Streaming ingest of landed raw records into the posts table.

Each micro-batch is cleaned like a batch load (null id or content dropped,
times parsed, one row per id by latest landing). Posts that landed before
the version already loaded drop, so files may arrive in any order and in any
split. The others are appended to an append-only change folder, marked as
inserted, updated or (null) equal to their stored row, and then merged into
the posts table on id.

The change folder is partitioned by ``load_seq`` (the micro-batch id) and
remembers when each loaded version landed. A batch replayed after a failure
merges the change partition it already wrote, so replays neither lose nor
double changes. A downstream stream reads the change folder and orders
versions of a post by ``load_seq``.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from keywatch.operators.cleaning import later_landings, load_batch
from keywatch.operators.merging import POST_TABLE_COLUMNS, with_change
from keywatch.schemas import POST_SCHEMA, RAW_POST_SCHEMA
from keywatch.sources.store import create_or_upsert, table_exists
from keywatch.streaming.common import read_file_stream, run_to_end, start_batches
from keywatch.streaming.enrichment import VERSION_COLUMN

log = logging.getLogger(__name__)

# The change folder: post rows with their landing time and kind of change,
# partitioned by the micro-batch that loaded them.
CHANGE_FEED_SCHEMA = StructType(
    POST_SCHEMA.fields
    + [
        StructField("landed_at", TimestampType()),
        StructField("change", StringType()),
        StructField(VERSION_COLUMN, LongType()),
    ]
)


def ingest_sink(table_path: str, changes_path: str, staging_dir: str):
    """The per-micro-batch writer of the streaming ingest."""

    def write_changes(raw: DataFrame, batch_id: int, staging: str) -> None:
        spark = raw.sparkSession
        cleaned = load_batch(raw, keep=("landed_at",))
        cleaned.write.parquet(f"{staging}/cleaned")
        batch = spark.read.schema(cleaned.schema).parquet(f"{staging}/cleaned")
        if table_exists(spark, table_path):
            stored = spark.read.schema(POST_SCHEMA).parquet(table_path)
        else:
            stored = spark.createDataFrame([], POST_SCHEMA)
        if table_exists(spark, changes_path):
            landings = spark.read.schema(CHANGE_FEED_SCHEMA).parquet(changes_path)
            batch = later_landings(batch, stored, landings.select("id", "landed_at"))
        (
            with_change(batch, stored)
            .withColumn(VERSION_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("append")
            .partitionBy(VERSION_COLUMN)
            .parquet(changes_path)
        )

    def write_batch(raw: DataFrame, batch_id: int) -> None:
        spark = raw.sparkSession
        staging = f"{staging_dir}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        # Changes are found against the table before this batch's merge and
        # written before it. A replayed batch whose changes were already
        # written keeps them: by then the merge may have happened, and
        # comparing again would find fewer changes.
        if not table_exists(spark, f"{changes_path}/{VERSION_COLUMN}={batch_id}"):
            write_changes(raw, batch_id, staging)
        loaded = spark.read.schema(CHANGE_FEED_SCHEMA).parquet(changes_path).where(F.col(VERSION_COLUMN) == batch_id)
        result = create_or_upsert(
            spark, table_path, loaded.select(*POST_TABLE_COLUMNS), f"{staging}/merge", stage_batch=False
        )
        log.info("ingest batch %d: %d posts loaded, %d replaced", batch_id, result["rows"], result["replaced"])

    return write_batch


def run_ingest(spark: SparkSession, raw_path: str, table_path: str, changes_path: str,
               checkpoint: str, staging_dir: str, available_now: bool = True,
               max_files_per_trigger: int | None = None):
    """Start the streaming ingest of landed records at ``raw_path``."""
    raw = read_file_stream(spark, raw_path, RAW_POST_SCHEMA, max_files_per_trigger)
    query = start_batches(raw, ingest_sink(table_path, changes_path, staging_dir), checkpoint,
                          available_now=available_now)
    if available_now:
        run_to_end(query)
    return query


def read_change_stream(spark: SparkSession, changes_path: str, max_files_per_trigger: int | None = None):
    """The change folder as a stream of post versions with their ``load_seq``."""
    return read_file_stream(spark, changes_path, CHANGE_FEED_SCHEMA, max_files_per_trigger).select(
        *POST_TABLE_COLUMNS, VERSION_COLUMN
    )
