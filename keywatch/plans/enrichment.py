"""Jobs that tag stored posts with lexicon hits and merge the result into
the stored enrichment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keywatch.operators import enrichment
from keywatch.operators.merging import upsert_matches
from keywatch.schemas import ENRICHED_SCHEMA
from keywatch.session import new_run_dir, use_utc
from keywatch.sources.store import overwrite_table
from keywatch.sources.tables import read_table


def _posts_and_lexicon(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    return read_table(spark, tables_dir, "post_store"), read_table(spark, tables_dir, "threat_terms")


def enriched_posts(spark: SparkSession, tables_dir: str, keep_benign: bool = True) -> DataFrame:
    posts, lexicon = _posts_and_lexicon(spark, tables_dir)
    return enrichment.enrich(posts, lexicon, keep_benign=keep_benign)


def enrich_posts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored post tagged with every entry it contains; benign posts
    give one row with null category, keyword and severity."""
    return enriched_posts(spark, tables_dir, keep_benign=True)


def enrich_posts_threats_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rows only, benign posts dropped."""
    return enriched_posts(spark, tables_dir, keep_benign=False)


def match_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (post, entry) pair where the content contains the pattern."""
    posts, lexicon = _posts_and_lexicon(spark, tables_dir)
    return enrichment.match_keywords(posts, lexicon)


def post_match_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored post with the ordered array of entries it hits."""
    posts, lexicon = _posts_and_lexicon(spark, tables_dir)
    return enrichment.post_match_arrays(posts, lexicon)


def keyword_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts hit per lexicon entry, entries hitting nothing included."""
    posts, lexicon = _posts_and_lexicon(spark, tables_dir)
    return enrichment.keyword_hit_counts(posts, lexicon)


def retired_keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hits of keywords that left the active lexicon."""
    use_utc(spark)
    return enrichment.retired_keyword_hits(
        read_table(spark, tables_dir, "hit_store"), read_table(spark, tables_dir, "threat_terms")
    )


def _merged_hit_store(spark: SparkSession, tables_dir: str, replace_post: bool, job: str) -> DataFrame:
    fresh = enriched_posts(spark, tables_dir)
    posts = read_table(spark, tables_dir, "post_store")
    merged = upsert_matches(read_table(spark, tables_dir, "hit_store"), fresh, replace_post, posts)
    path = f"{new_run_dir(spark, job)}/hit_store"
    merged.write.parquet(path)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path)


def upsert_hit_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh enrichment of all stored posts merged into the stored
    enrichment table, replacing every earlier row of each re-enriched post."""
    return _merged_hit_store(spark, tables_dir, True, "upsert_hit_store")


def upsert_hit_store_keep_old(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same merge row by row on (id, category, keyword), keeping old hits
    the fresh enrichment lacks."""
    return _merged_hit_store(spark, tables_dir, False, "upsert_hit_store_keep_old")


def reenrich_after_lexicon_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the enrichment table whole from all stored posts and the
    current lexicon, overwriting the previous table.

    The job starts the table from the stored enrichment rows, then replaces
    it as a whole; the new rows never read the table they replace.
    """
    path = f"{new_run_dir(spark, 'reenrich_after_lexicon_change')}/enriched"
    read_table(spark, tables_dir, "hit_store").write.parquet(path)
    overwrite_table(enriched_posts(spark, tables_dir), path)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path)


def hit_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text around each hit, so that it can be judged without the post."""
    posts, lexicon = _posts_and_lexicon(spark, tables_dir)
    return enrichment.hit_context(posts, lexicon)


def audit_stored_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose stored hits are missing, outdated or orphaned, to repair
    what lost batches, edits and lexicon changes left behind."""
    posts, lexicon = _posts_and_lexicon(spark, tables_dir)
    return enrichment.audit_stored_hits(posts, lexicon, read_table(spark, tables_dir, "hit_store"))


def suggest_lexicon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words unusually common in posts of a category that the lexicon lacks."""
    posts, lexicon = _posts_and_lexicon(spark, tables_dir)
    counts = enrichment.category_word_counts(posts, lexicon)
    path = f"{new_run_dir(spark, 'suggest_lexicon_terms')}/word_counts"
    counts.write.parquet(path)
    return enrichment.suggest_lexicon_terms(spark.read.schema(counts.schema).parquet(path), lexicon)
