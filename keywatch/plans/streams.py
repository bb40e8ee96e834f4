"""Streaming jobs over the stored tables.

Each job reads a stored table as an append-only file stream, runs its
query with an available-now trigger (everything that has arrived, then
stop) under a fresh checkpoint, and returns the table its sink maintains.
In production the same queries run on the default trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keywatch.plans.settings import AS_OF, REPORT_DAYS, STREAM_FILES_PER_TRIGGER
from keywatch.schemas import POST_SCHEMA
from keywatch.session import new_run_dir, use_utc
from keywatch.sources.store import write_partitioned
from keywatch.sources.tables import read_table, table_glob
from keywatch.streaming import reports as stream_reports
from keywatch.streaming.alerts import close_windows, open_closing_folder, run_alerts
from keywatch.streaming.common import read_file_stream, run_to_end, start_batches
from keywatch.streaming.enrichment import (
    enriched_stream,
    read_enriched_table,
    run_enrichment,
    seed_enriched_table,
)
from keywatch.streaming.enrichment import enrichment_sink
from keywatch.streaming.ingest import read_change_stream, run_ingest


def enrich_posts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored posts through enrichment into the enriched table,
    which starts as the stored enrichment rows; return the final table."""
    use_utc(spark)
    run = new_run_dir(spark, "enrich_posts_stream")
    table = f"{run}/enriched"
    seed_enriched_table(read_table(spark, tables_dir, "hit_store"), table)
    run_enrichment(
        spark,
        table_glob(tables_dir, "post_store"),
        table,
        f"{run}/checkpoint",
        read_table(spark, tables_dir, "threat_terms"),
        f"{run}/staging",
        max_files_per_trigger=STREAM_FILES_PER_TRIGGER,
    )
    return read_enriched_table(spark, table)


def _ingest_stage(spark: SparkSession, tables_dir: str, run: str) -> tuple[str, str]:
    posts_table = f"{run}/posts"
    changes = f"{run}/changes"
    write_partitioned(read_table(spark, tables_dir, "post_store"), posts_table)
    run_ingest(
        spark,
        table_glob(tables_dir, "web_posts_raw"),
        posts_table,
        changes,
        f"{run}/checkpoints/ingest",
        f"{run}/staging/ingest",
        max_files_per_trigger=STREAM_FILES_PER_TRIGGER,
    )
    return posts_table, changes


def stream_ingest_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed records into the posts table (which starts as the
    stored posts), appending the loaded posts with their kind of change to a
    change folder; return the final posts table."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_ingest_landed_records")
    posts_table, _ = _ingest_stage(spark, tables_dir, run)
    return spark.read.schema(POST_SCHEMA).parquet(posts_table)


def stream_ingest_and_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest, then streaming enrichment of every post it loaded,
    changed or not, into the enriched table (which starts as the stored
    enrichment rows)."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_ingest_and_enrich")
    _, changes = _ingest_stage(spark, tables_dir, run)
    table = f"{run}/enriched"
    seed_enriched_table(read_table(spark, tables_dir, "hit_store"), table)
    stream = enriched_stream(
        read_change_stream(spark, changes, STREAM_FILES_PER_TRIGGER), read_table(spark, tables_dir, "threat_terms")
    )
    query = start_batches(
        stream, enrichment_sink(table, f"{run}/staging/enrich"), f"{run}/checkpoints/enrich"
    )
    run_to_end(query)
    return read_enriched_table(spark, table)


def _post_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = read_file_stream(spark, table_glob(tables_dir, "post_store"), POST_SCHEMA, STREAM_FILES_PER_TRIGGER)
    return enriched_stream(posts, read_table(spark, tables_dir, "threat_terms"))


def stream_daily_threat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily threat counts kept current as stored posts stream in."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_daily_threat_counts")
    state = stream_reports.daily_counts_state(_post_stream(spark, tables_dir))
    query = start_batches(
        state, stream_reports.overwrite_sink(f"{run}/counts"), f"{run}/checkpoint", output_mode="complete"
    )
    run_to_end(query)
    return spark.read.parquet(f"{run}/counts").orderBy("event_date", "source", "category")


def stream_latest_hit_per_category(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                                   days: int = REPORT_DAYS) -> DataFrame:
    """The newest recent hit per category kept current as posts stream in."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_latest_hit_per_category")
    state = stream_reports.latest_hit_state(_post_stream(spark, tables_dir), as_of, days)
    query = start_batches(
        stream_reports.latest_hit_rows(state),
        stream_reports.overwrite_sink(f"{run}/latest"),
        f"{run}/checkpoint",
        output_mode="complete",
    )
    run_to_end(query)
    return spark.read.parquet(f"{run}/latest")


def stream_threat_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for categories that several posts of one day hit, raised as the
    landed records stream in; a second run from the checkpoint raises those
    of the windows still open at the end."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_threat_alerts")
    closing, alerts = f"{run}/closing", f"{run}/alerts"
    open_closing_folder(spark, closing)
    lexicon = read_table(spark, tables_dir, "threat_terms")
    arguments = (table_glob(tables_dir, "web_posts_raw"), closing, alerts, f"{run}/checkpoint", lexicon)
    run_alerts(spark, *arguments, max_files_per_trigger=STREAM_FILES_PER_TRIGGER)
    close_windows(spark, closing)
    run_alerts(spark, *arguments, max_files_per_trigger=STREAM_FILES_PER_TRIGGER)
    return spark.read.schema("category string, window_start timestamp, window_end timestamp, posts bigint").parquet(alerts)
