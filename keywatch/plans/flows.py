"""End-to-end jobs: from landed records, or from fetched payloads, to daily
threat counts, writing every intermediate table on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keywatch.operators import collectors
from keywatch.operators.cleaning import drop_incomplete, latest_per_key, with_event_date
from keywatch.operators.enrichment import enrich
from keywatch.operators.reports import daily_threat_counts
from keywatch.plans.posts import ingest_into, seed_posts_table
from keywatch.plans.settings import ARCHIVE_LAG_DAYS, AS_OF, COLLECTION_DAYS, MIN_CONTENT_LENGTH
from keywatch.schemas import ENRICHED_SCHEMA, POST_FIELDS, POST_SCHEMA
from keywatch.session import new_run_dir, use_utc
from keywatch.sources.chunks import read_chunk_records, write_raw_chunks
from keywatch.sources.store import overwrite_table, write_partitioned
from keywatch.sources.tables import read_table


def _enrich_and_count(spark: SparkSession, posts: DataFrame, lexicon: DataFrame, path: str) -> DataFrame:
    overwrite_table(enrich(posts, lexicon), path)
    return daily_threat_counts(spark.read.schema(ENRICHED_SCHEMA).parquet(path))


def raw_to_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed records into the posts table (starting from the
    stored posts), enrich every post, and count hits per day, source and
    category."""
    use_utc(spark)
    run = new_run_dir(spark, "raw_to_daily_counts")
    table = f"{run}/posts"
    seed_posts_table(spark, tables_dir, table)
    ingest_into(spark, table, read_table(spark, tables_dir, "web_posts_raw"), f"{run}/staging")
    posts = spark.read.schema(POST_SCHEMA).parquet(table)
    return _enrich_and_count(spark, posts, read_table(spark, tables_dir, "threat_terms"), f"{run}/enriched")


def clean_collected(records: DataFrame) -> DataFrame:
    """Collected records to one post per id: null id or content drops; the
    latest creation time wins (nulls last), ties to the greater content."""
    return latest_per_key(drop_incomplete(records).select(*POST_FIELDS), "id", ["created_at_utc", "content"])


def payloads_to_daily_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                             days: int = COLLECTION_DAYS, lag: int = ARCHIVE_LAG_DAYS,
                             min_length: int = MIN_CONTENT_LENGTH) -> DataFrame:
    """Collect all sources from the fetched payloads, land them as raw
    chunks, clean them into a posts table, enrich it and count hits per
    day, source and category."""
    use_utc(spark)
    run = new_run_dir(spark, "payloads_to_daily_counts")
    traced = collectors.collect_all_sources_traced(
        read_table(spark, tables_dir, "listing_pages"),
        read_table(spark, tables_dir, "article_html"),
        as_of, days, lag, min_length,
    )
    write_raw_chunks(traced, f"{run}/landing")
    posts = with_event_date(clean_collected(read_chunk_records(spark, f"{run}/landing")))
    write_partitioned(posts, f"{run}/posts")
    stored = spark.read.schema(POST_SCHEMA).parquet(f"{run}/posts")
    return _enrich_and_count(spark, stored, read_table(spark, tables_dir, "threat_terms"), f"{run}/enriched")
