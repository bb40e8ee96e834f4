"""Parsing of fetched listing payloads and the collectors' item-level rules.

Listing pages arrive as rows (crawl_id, source, feed, page, archive_date,
fetched_at, body). JSON bodies are parsed by Spark's JSON reader in the JVM;
blog archive HTML goes through an Arrow UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywatch.functions.html import extract_archive_items
from keywatch.functions.times import (
    date_window_start,
    epoch_seconds_to_instant,
    parse_iso_instant,
)
from keywatch.schemas import ARTICLE_ITEM_SCHEMA, FORUM_POST_SCHEMA

ARTICLE_SOURCE = "articlehub"
BLOG_SOURCE = "ledgerblog"
FORUM_SOURCE = "threadboard"

# Fields the article API and the forum audit for absence and emptiness.
ARTICLE_AUDIT_FIELDS = ["type_of", "id", "url", "title", "description", "published_at", "tag_list", "user"]
FORUM_AUDIT_FIELDS = ["id", "author", "title", "permalink", "selftext", "created_utc"]


def _pages_of(pages: DataFrame, source: str) -> DataFrame:
    # Rows equal in (crawl_id, page) are copies of one fetched page (a page
    # fetched again); keep one so each listed item appears once per page.
    return pages.where(F.col("source") == F.lit(source)).dropDuplicates(["crawl_id", "page"])


def _typed_page():
    """The page as a variant, which tells texts from objects; null where no text starts like an object."""
    return F.when(F.col("body").rlike(r'"(\{|\\u007[bB])'), F.try_parse_json("body")).alias("_page")


def _is_object(value):
    """Whether an element is a JSON object and not text that holds one."""
    typed = F.coalesce(F.to_json(value).startswith("{"), F.lit(False))
    return F.col("_raw").startswith("{") & (F.col("_page").isNull() | typed)


def _article_elements(pages: DataFrame) -> DataFrame:
    """The objects in each article-API page as JSON text (``_raw``), with their
    0-based position. Elements are parsed one by one, so an element that is
    not an object drops alone."""
    elements = _pages_of(pages, ARTICLE_SOURCE).select(
        "crawl_id", "feed", "page", _typed_page(), F.posexplode(F.from_json("body", "array<string>")).alias("pos", "_raw")
    )
    typed = F.get(F.col("_page").try_cast("array<variant>"), F.col("pos"))
    return elements.where(_is_object(typed)).drop("_page")


def _forum_elements(pages: DataFrame) -> DataFrame:
    """The ``data.children[].data`` objects of each forum page as JSON text, as above."""
    children = F.from_json("body", "data struct<children: array<string>>")["data"]["children"]
    elements = _pages_of(pages, FORUM_SOURCE).select(
        "crawl_id", "feed", "page", _typed_page(), F.posexplode(children).alias("pos", "_child")
    ).withColumn("_raw", F.from_json("_child", "data string")["data"])
    typed = F.get(F.try_variant_get("_page", "$.data.children", "array<variant>"), F.col("pos"))
    return elements.where(_is_object(F.try_variant_get(typed, "$.data", "variant"))).drop("_page", "_child")


def _article_items(pages: DataFrame) -> DataFrame:
    return _article_elements(pages).withColumn("_item", F.from_json("_raw", ARTICLE_ITEM_SCHEMA)).select(
        "crawl_id",
        "feed",
        "page",
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"_item.{name}").alias(name) for name in
          ["type_of", "id", "url", "title", "description", "published_at", "tag_list"]],
        F.col("_item.user.name").alias("author"),
        "_raw",
    )


def _forum_items(pages: DataFrame) -> DataFrame:
    return _forum_elements(pages).withColumn("_item", F.from_json("_raw", FORUM_POST_SCHEMA)).select(
        "crawl_id",
        "feed",
        "page",
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"_item.{name}").alias(name) for name in
          ["id", "author", "title", "permalink", "selftext", "created_utc"]],
        "_raw",
    )


def parse_article_listing(pages: DataFrame, with_feed: bool = False) -> DataFrame:
    """One row per object in each article-API page (a JSON array), with its
    0-based position. A numeric id becomes its decimal text. ``with_feed``
    also keeps the page's feed name."""
    return _article_items(pages).drop("_raw", *([] if with_feed else ["feed"]))


def parse_forum_listing(pages: DataFrame) -> DataFrame:
    """One row per ``data.children[].data`` of each forum page, every page
    (the last included), with the page's feed."""
    return _forum_items(pages).drop("_raw")


def parse_blog_archive_listing(pages: DataFrame) -> DataFrame:
    """One row per ``<article>`` in ``div#content`` of each blog archive page."""
    listing = _pages_of(pages, BLOG_SOURCE).select(
        "crawl_id",
        "feed",
        "page",
        "archive_date",
        F.posexplode(extract_archive_items(F.col("body"))).alias("pos", "item"),
    )
    return listing.select(
        "crawl_id",
        "feed",
        "page",
        "archive_date",
        F.col("pos").cast("int").alias("pos"),
        "item.article_id",
        "item.title",
        "item.href",
        "item.summary",
    )


def filter_type(items: DataFrame, type_of: str = "article") -> DataFrame:
    """Keep items whose ``type_of`` equals the value exactly."""
    return items.where(F.col("type_of") == F.lit(type_of))


def _non_empty(column: str, numeric: bool = False):
    c = F.col(column)
    test = c.isNotNull()
    if numeric:
        return test & (c != F.lit(0))
    return test & (c != F.lit(""))


def require_non_empty(items: DataFrame, columns: list[str], numeric: tuple[str, ...] = ()) -> DataFrame:
    """Drop items where any listed field is absent, null, '' or the number 0."""
    test = F.lit(True)
    for name in columns:
        test = test & _non_empty(name, name in numeric)
    return items.where(test)


def _not_zero(*fields: str):
    """Fields of the item's JSON text that must not hold the number 0, which a text column can't tell from "0"."""
    values = F.from_json("_raw", "map<string, variant>")
    test = F.lit(True)
    for name in fields:
        test = test & ~F.coalesce(_is_zero(F.to_json(F.try_element_at(values, F.lit(name)))), F.lit(False))
    return test


def complete_article_items(pages: DataFrame) -> DataFrame:
    """Article-API items of any type with a url and a publication time."""
    items = require_non_empty(_article_items(pages), ["url", "published_at"])
    return items.where(_not_zero("url", "published_at")).drop("_raw")


def article_items_passing(pages: DataFrame, with_feed: bool = False) -> DataFrame:
    """Article-API items of type article with a url and a publication time."""
    return filter_type(complete_article_items(pages)).drop(*([] if with_feed else ["feed"]))


def forum_items_passing(pages: DataFrame) -> DataFrame:
    """Forum items with a text body and a non-zero creation time."""
    items = require_non_empty(_forum_items(pages), ["selftext", "created_utc"], numeric=("created_utc",))
    return items.where(_not_zero("selftext")).drop("_raw")


def archive_pages_in_window(pages: DataFrame, as_of, days: int = 5, lag: int = 0) -> DataFrame:
    """Blog archive pages dated from ``as_of - days`` to ``as_of - lag``,
    both inclusive; the page date is tested, not post times."""
    first = date_window_start(as_of, days)
    last = date_window_start(as_of, lag)
    # Copies of a page share its date, so the window comes first and reaches the scan.
    return _pages_of(pages.where(F.col("archive_date").between(F.lit(first), F.lit(last))), BLOG_SOURCE)


def article_time():
    return parse_iso_instant(F.col("published_at"))


def forum_time():
    return epoch_seconds_to_instant(F.col("created_utc"))


def take_until_stale(pages: DataFrame, as_of, days: int = 5) -> DataFrame:
    """Per collection run, the valid items listed before the first stale one.

    Items that fail the type or field rules never stop a run. The first
    stale position of each run is a small partial aggregate joined back, so
    no run has to be ordered within a single task.
    """
    start = date_window_start(as_of, days)
    articles = article_items_passing(pages).select(
        F.lit(ARTICLE_SOURCE).alias("source"), "crawl_id", "page", "pos", "id",
        article_time().alias("_time"),
    )
    forum = forum_items_passing(pages).select(
        F.lit(FORUM_SOURCE).alias("source"), "crawl_id", "page", "pos", "id",
        forum_time().alias("_time"),
    )
    items = articles.unionByName(forum).withColumn(
        "_stale", F.coalesce(F.to_date("_time") < F.lit(start), F.lit(False))
    )
    first_stale = (
        items.where("_stale")
        .groupBy("crawl_id")
        .agg(F.min(F.struct("page", "pos")).alias("_first_stale"))
    )
    kept = items.join(first_stale, "crawl_id", "left").where(
        F.col("_first_stale").isNull() | (F.struct("page", "pos") < F.col("_first_stale"))
    )
    return kept.select("source", "crawl_id", "page", "pos", "id")


def audit_fields(pages: DataFrame) -> DataFrame:
    """Per source and checked field, items without the key (absent_count)
    and items whose value is null, '', 0, [] or {} (empty_count).

    Items are parsed as maps of variants, so an absent key and a null value
    stay apart, and so do the number 0 and the text "0". Each source is one
    global aggregate, so every (source, field) row exists even when both
    counts are 0.
    """
    values = F.from_json("_raw", "map<string, variant>").alias("m")
    return _audit(_article_elements(pages).select(values), ARTICLE_SOURCE, ARTICLE_AUDIT_FIELDS).unionByName(
        _audit(_forum_elements(pages).select(values), FORUM_SOURCE, FORUM_AUDIT_FIELDS)
    )


def _is_zero(json_text):
    """Whether JSON text is the number 0; texts keep their quotes and never are."""
    return json_text.try_cast("double") == F.lit(0.0)


def _empty_json_text(json_text):
    return (
        json_text.isNull()
        | json_text.isin("null", '""', "[]", "{}")
        | F.coalesce(_is_zero(json_text), F.lit(False))
    )


def _audit(items: DataFrame, source: str, fields: list[str]) -> DataFrame:
    m = F.col("m")
    aggs = []
    for i, name in enumerate(fields):
        present = F.coalesce(F.map_contains_key(m, F.lit(name)), F.lit(False))
        aggs.append(F.count_if(~present).alias(f"_a{i}"))
        aggs.append(F.count_if(present & _empty_json_text(F.to_json(F.try_element_at(m, F.lit(name))))).alias(f"_e{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(source).alias("source"),
                F.lit(name).alias("field"),
                F.col(f"_a{i}").cast("long").alias("absent_count"),
                F.col(f"_e{i}").cast("long").alias("empty_count"),
            )
            for i, name in enumerate(fields)
        ]
    )
    return items.agg(*aggs).select(F.inline(rows))

