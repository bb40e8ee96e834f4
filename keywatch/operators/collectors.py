"""Normalisers that turn fetched payloads into raw post records.

Each collector applies the source's item rules (type, required fields,
recency, archive window), looks up fetched article pages by URL, extracts
their text, applies the minimum length and maps the item to the nine post
fields. Filters run before the page lookup and before any HTML is parsed.

The ``traced`` variants also carry the listing page each record came from
(source, feed, crawl_id, page, pos), which landing needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywatch.functions.html import extract_blog_page, extract_paragraphs
from keywatch.functions.times import date_window_start
from keywatch.operators.cleaning import filter_min_length
from keywatch.operators.listings import (
    ARTICLE_SOURCE,
    BLOG_SOURCE,
    FORUM_SOURCE,
    archive_pages_in_window,
    article_items_passing,
    article_time,
    forum_items_passing,
    forum_time,
    parse_blog_archive_listing,
    parse_article_listing,
    require_non_empty,
)
from keywatch.schemas import POST_FIELDS

TRACE_COLUMNS = ["source", "feed", "crawl_id", "page", "pos"]


def _empty_to_null(column):
    return F.when(column != F.lit(""), column)


def attach_html(items: DataFrame, html: DataFrame, url_column: str = "url") -> DataFrame:
    """Each item with its fetched page (``html``, ``fetched_at``), matched on
    the exact URL; items with no page drop. ``html`` is unique on ``url``."""
    pages = html.select(F.col("url").alias("_page_url"), *[c for c in html.columns if c != "url"])
    return items.join(pages, F.col(url_column) == F.col("_page_url"), "inner").drop("_page_url")


def attached_article_pages(pages: DataFrame, html: DataFrame) -> DataFrame:
    """Article-API items with a non-empty url matched to their fetched page."""
    items = require_non_empty(parse_article_listing(pages), ["url"])
    return attach_html(items, html.select("url", "fetched_at"))


def collect_article_api_traced(pages: DataFrame, html: DataFrame, as_of, days: int = 5,
                               min_length: int = 50,
                               container: str = "div#article-body") -> DataFrame:
    start = date_window_start(as_of, days)
    items = article_items_passing(pages, with_feed=True).withColumn("_created", article_time())
    recent = items.where(F.to_date("_created") >= F.lit(start))
    with_page = attach_html(recent, html.select("url", "fetched_at", "html"))
    extracted = with_page.withColumn("_content", extract_paragraphs(F.col("html"), container))
    kept = filter_min_length(extracted.where(F.col("_content").isNotNull()), min_length, "_content")
    return kept.select(
        F.lit(ARTICLE_SOURCE).alias("source"),
        "feed",
        "crawl_id",
        "page",
        "pos",
        F.concat(F.lit(ARTICLE_SOURCE + "__"), F.coalesce(F.col("id"), F.lit("0"))).alias("id"),
        _empty_to_null(F.col("author")).alias("author"),
        F.col("url").alias("article_url"),
        "title",
        F.col("description").alias("short_description"),
        F.col("_created").alias("created_at_utc"),
        F.coalesce(F.col("tag_list"), F.array().cast("array<string>")).alias("tags"),
        F.col("_content").alias("content"),
    )


def collect_blog_archive_traced(pages: DataFrame, html: DataFrame, as_of, days: int = 5,
                                lag: int = 0, min_length: int = 50) -> DataFrame:
    window_pages = archive_pages_in_window(pages, as_of, days, lag)
    listed = require_non_empty(parse_blog_archive_listing(window_pages), ["href"])
    with_page = attach_html(listed, html, "href")
    parsed = with_page.withColumn("_blog", extract_blog_page(F.col("html")))
    created = F.try_to_timestamp(F.col("_blog.datetime"))
    complete = parsed.where(
        F.col("_blog.author").isNotNull()
        & F.col("_blog.datetime").isNotNull()
        & F.col("_blog.content").isNotNull()
    ).withColumn("_created", created).where(F.col("_created").isNotNull())
    kept = filter_min_length(complete.withColumn("_content", F.col("_blog.content")), min_length, "_content")
    return kept.select(
        F.lit(BLOG_SOURCE).alias("source"),
        "feed",
        "crawl_id",
        "page",
        "pos",
        F.concat(F.lit(BLOG_SOURCE + "__"), F.replace(F.col("article_id"), F.lit("post-"), F.lit(""))).alias("id"),
        F.col("_blog.author").alias("author"),
        F.col("href").alias("article_url"),
        "title",
        F.col("summary").alias("short_description"),
        F.col("_created").alias("created_at_utc"),
        F.col("_blog.tags").alias("tags"),
        F.col("_content").alias("content"),
    )


def collect_forum_feeds_traced(pages: DataFrame, as_of, days: int = 5) -> DataFrame:
    start = date_window_start(as_of, days)
    items = forum_items_passing(pages).withColumn("_created", forum_time())
    recent = items.where(F.to_date("_created") >= F.lit(start))
    return recent.select(
        F.lit(FORUM_SOURCE).alias("source"),
        "feed",
        "crawl_id",
        "page",
        "pos",
        F.concat(F.lit(FORUM_SOURCE + "__"), F.coalesce(F.col("id"), F.lit("0"))).alias("id"),
        _empty_to_null(F.col("author")).alias("author"),
        F.col("permalink").alias("article_url"),
        "title",
        F.lit(None).cast("string").alias("short_description"),
        F.col("_created").alias("created_at_utc"),
        F.array(F.col("feed")).alias("tags"),
        F.col("selftext").alias("content"),
    )


def collect_all_sources_traced(pages: DataFrame, html: DataFrame, as_of, days: int = 5,
                               lag: int = 0, min_length: int = 50) -> DataFrame:
    """Records of all three sources, each traced to its listing page."""
    return (
        collect_article_api_traced(pages, html, as_of, days, min_length)
        .unionByName(collect_blog_archive_traced(pages, html, as_of, days, lag, min_length))
        .unionByName(collect_forum_feeds_traced(pages, as_of, days))
    )


def records(traced: DataFrame) -> DataFrame:
    """Drop the trace columns, keeping the nine post fields."""
    return traced.select(*POST_FIELDS)


def collect_article_api(pages, html, as_of, days=5, min_length=50, container="div#article-body"):
    """Raw post records of recent, long-enough article-API articles."""
    return records(collect_article_api_traced(pages, html, as_of, days, min_length, container))


def collect_blog_archive(pages, html, as_of, days=5, lag=0, min_length=50):
    """Raw post records of blog articles listed on archive pages in the window."""
    return records(collect_blog_archive_traced(pages, html, as_of, days, lag, min_length))


def collect_forum_feeds(pages, as_of, days=5):
    """Raw post records of recent forum text posts of every feed."""
    return records(collect_forum_feeds_traced(pages, as_of, days))


def collect_all_sources(pages, html, as_of, days=5, lag=0, min_length=50):
    """Raw post records of all three sources; repeats stay repeated."""
    return records(collect_all_sources_traced(pages, html, as_of, days, lag, min_length))
