"""Jobs over fetched payloads: listing pages and article pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keywatch.functions.html import extract_blog_page, extract_paragraphs
from keywatch.operators import collectors, listings, losses
from keywatch.plans.settings import ARCHIVE_LAG_DAYS, AS_OF, COLLECTION_DAYS, MIN_CONTENT_LENGTH
from keywatch.session import new_run_dir, use_utc
from keywatch.sources.chunks import write_raw_chunks
from keywatch.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "listing_pages")


def _html(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "article_html")


def parse_article_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article-API listing pages exploded to one row per listed item."""
    return listings.parse_article_listing(_pages(spark, tables_dir))


def parse_forum_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forum listing pages of every feed exploded to one row per post."""
    return listings.parse_forum_listing(_pages(spark, tables_dir))


def parse_blog_archive_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blog archive pages exploded to one row per listed article."""
    return listings.parse_blog_archive_listing(_pages(spark, tables_dir)).select(
        "crawl_id", "archive_date", "pos", "article_id", "title", "href", "summary"
    )


def filter_article_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed article-API items whose type is article."""
    return listings.filter_type(listings.parse_article_listing(_pages(spark, tables_dir)))


def require_non_empty_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed items of each source whose required fields are present and non-empty."""
    pages = _pages(spark, tables_dir)
    articles = listings.complete_article_items(pages)
    blog = listings.require_non_empty(listings.parse_blog_archive_listing(pages), ["href"])
    forum = listings.forum_items_passing(pages)
    cols = ["crawl_id", "page", "pos"]
    return (
        articles.select(F.lit(listings.ARTICLE_SOURCE).alias("source"), *cols)
        .unionByName(blog.select(F.lit(listings.BLOG_SOURCE).alias("source"), *cols))
        .unionByName(forum.select(F.lit(listings.FORUM_SOURCE).alias("source"), *cols))
    )


def archive_pages_in_window(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                            days: int = COLLECTION_DAYS, lag: int = ARCHIVE_LAG_DAYS) -> DataFrame:
    """Blog archive pages dated inside the collection window."""
    return listings.archive_pages_in_window(_pages(spark, tables_dir), as_of, days, lag).select(
        "crawl_id", "archive_date"
    )


def take_until_stale(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                     days: int = COLLECTION_DAYS) -> DataFrame:
    """Per collection run, valid items listed before the first stale one."""
    return listings.take_until_stale(_pages(spark, tables_dir), as_of, days)


def audit_item_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absent and empty counts per source and checked listing field."""
    return listings.audit_fields(_pages(spark, tables_dir))


def attach_article_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed articles with a url matched to their fetched page."""
    attached = collectors.attached_article_pages(_pages(spark, tables_dir), _html(spark, tables_dir))
    return attached.select("crawl_id", "page", "pos", "url", "fetched_at")


def extract_article_paragraphs(spark: SparkSession, tables_dir: str,
                               container: str = "div#article-body") -> DataFrame:
    """Paragraph text of each fetched page's body container."""
    extracted = _html(spark, tables_dir).select(
        "url", extract_paragraphs(F.col("html"), container).alias("content")
    )
    return extracted.where(F.col("content").isNotNull())


def extract_blog_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author, category tags and publication time of blog article pages."""
    parsed = _html(spark, tables_dir).select("url", extract_blog_page(F.col("html")).alias("b"))
    return parsed.where(F.col("b.author").isNotNull()).select(
        "url",
        F.col("b.author").alias("author"),
        F.col("b.tags").alias("tags"),
        F.try_to_timestamp(F.col("b.datetime")).alias("created_at_utc"),
    )


def extract_blog_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body text of blog pages from the direct children of the content container."""
    parsed = _html(spark, tables_dir).select("url", extract_blog_page(F.col("html")).alias("b"))
    return parsed.where(F.col("b.content").isNotNull()).select("url", F.col("b.content").alias("content"))


def collect_article_api(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = COLLECTION_DAYS,
                        min_length: int = MIN_CONTENT_LENGTH) -> DataFrame:
    """Raw post records of recent, long-enough article-API articles."""
    return collectors.collect_article_api(_pages(spark, tables_dir), _html(spark, tables_dir), as_of, days, min_length)


def collect_blog_archive(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = COLLECTION_DAYS,
                         lag: int = ARCHIVE_LAG_DAYS, min_length: int = MIN_CONTENT_LENGTH) -> DataFrame:
    """Raw post records of blog articles from archive pages in the window."""
    return collectors.collect_blog_archive(
        _pages(spark, tables_dir), _html(spark, tables_dir), as_of, days, lag, min_length
    )


def collect_forum_feeds(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                        days: int = COLLECTION_DAYS) -> DataFrame:
    """Raw post records of recent forum text posts."""
    return collectors.collect_forum_feeds(_pages(spark, tables_dir), as_of, days)


def collect_all_sources(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = COLLECTION_DAYS,
                        lag: int = ARCHIVE_LAG_DAYS, min_length: int = MIN_CONTENT_LENGTH) -> DataFrame:
    """Raw post records of all three sources together."""
    return collectors.collect_all_sources(
        _pages(spark, tables_dir), _html(spark, tables_dir), as_of, days, lag, min_length
    )


def land_raw_chunks(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = COLLECTION_DAYS,
                    lag: int = ARCHIVE_LAG_DAYS, min_length: int = MIN_CONTENT_LENGTH) -> DataFrame:
    """Write the collected records as one JSON array per listing page and
    return what each chunk holds."""
    traced = collectors.collect_all_sources_traced(
        _pages(spark, tables_dir), _html(spark, tables_dir), as_of, days, lag, min_length
    )
    return write_raw_chunks(traced, f"{new_run_dir(spark, 'land_raw_chunks')}/landing")


def collection_losses(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Listed items per source by what became of them: collected, or why not."""
    return losses.collection_losses(
        _pages(spark, tables_dir), _html(spark, tables_dir), as_of, COLLECTION_DAYS, ARCHIVE_LAG_DAYS, MIN_CONTENT_LENGTH
    )
