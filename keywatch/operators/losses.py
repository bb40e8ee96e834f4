"""What becomes of each listed item on its way to a post record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywatch.functions.html import extract_blog_page, extract_paragraphs
from keywatch.functions.times import date_window_start
from keywatch.operators import listings

KEY = ["crawl_id", "page", "pos"]


def _with_rest(items: DataFrame, passing: DataFrame) -> DataFrame:
    """``items`` with ``passes``, whether ``passing`` holds them."""
    return items.join(passing.select(*KEY, F.lit(True).alias("passes")), KEY, "left")


def _page_outcome(items: DataFrame, html: DataFrame, content: Column, readable: Column, min_length: int) -> DataFrame:
    """``outcome`` of items that need their page; those with an outcome keep it.

    Each wanted page is parsed once, whatever the number of items that list
    it, and only the length of its content meets the items.
    """
    open_items = items.where("outcome IS NULL")
    wanted = open_items.select("url").distinct()
    parsed = html.select("url", "html").join(wanted, "url", "left_semi").select("url", content.alias("parsed"))
    lengths = parsed.select("url", F.lit(True).alias("fetched"), F.when(readable, F.length(_text(parsed))).alias("length"))
    outcome = (
        F.when(F.col("fetched").isNull(), "no_page")
        .when(F.col("length").isNull(), "unreadable_page")
        .when(F.col("length") <= min_length, "too_short")
        .otherwise("collected")
    )
    return items.where("outcome IS NOT NULL").select("outcome").union(
        open_items.join(lengths, "url", "left").select(outcome.alias("outcome"))
    )


def _text(parsed: DataFrame) -> Column:
    return F.col("parsed") if dict(parsed.dtypes)["parsed"] == "string" else F.col("parsed.content")


def collection_losses(pages: DataFrame, html: DataFrame, as_of, days: int = 5, lag: int = 0,
                      min_length: int = 50, container: str = "div#article-body") -> DataFrame:
    """Listed items per source and outcome, the first that applies to an item.

    'not_article', 'missing_field', 'bad_time', 'out_of_window', 'no_page',
    'unreadable_page', 'too_short' or 'collected'; outcomes that don't occur
    have no row. The rules are those of the collectors, so 'collected' counts
    the records they make.
    """
    start = F.lit(date_window_start(as_of, days))

    def dated(time: Column) -> Column:
        return F.when(time.isNull(), "bad_time").when(F.to_date(time) < start, "out_of_window")

    missing = F.when(F.col("passes").isNull(), "missing_field")
    articles = _with_rest(listings.parse_article_listing(pages), listings.complete_article_items(pages))
    is_article = F.coalesce(F.col("type_of") == "article", F.lit(False))
    articles = articles.select("url", F.coalesce(F.when(~is_article, "not_article"), missing, dated(listings.article_time())).alias("outcome"))
    articles = _page_outcome(articles, html, extract_paragraphs(F.col("html"), container), F.col("parsed").isNotNull(), min_length)

    last = F.lit(date_window_start(as_of, lag))
    in_window = F.coalesce(F.col("archive_date").between(start, last), F.lit(False))
    blog = listings.parse_blog_archive_listing(pages).select(
        F.col("href").alias("url"),
        F.when(F.coalesce("href", F.lit("")) == "", "missing_field").when(~in_window, "out_of_window").alias("outcome"),
    )
    readable = F.col("parsed.author").isNotNull() & F.try_to_timestamp(F.col("parsed.datetime")).isNotNull()
    blog = _page_outcome(blog, html, extract_blog_page(F.col("html")), readable, min_length)

    forum = _with_rest(listings.parse_forum_listing(pages), listings.forum_items_passing(pages))
    forum = forum.select(F.coalesce(missing, dated(listings.forum_time()), F.lit("collected")).alias("outcome"))

    counted = [
        items.select(F.lit(source).alias("source"), "outcome")
        for source, items in ((listings.ARTICLE_SOURCE, articles), (listings.BLOG_SOURCE, blog), (listings.FORUM_SOURCE, forum))
    ]
    return counted[0].union(counted[1]).union(counted[2]).groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("items"))
