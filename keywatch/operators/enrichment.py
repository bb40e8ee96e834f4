"""Keyword enrichment of posts against a lexicon, and lexicon curation.

Every job matches the same way: the lexicon's distinct entries are collected
and broadcast, and one pass over each post finds all its hits, without a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywatch.functions.keywords import keyword_matches, lexicon_entries, lower_text
from keywatch.schemas import ENRICHED_SCHEMA

ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]
POST_COLUMNS = ["id", "source", "content", "created_at_utc"]


def enrich(posts: DataFrame, lexicon: DataFrame, keep_benign: bool = True,
           entries=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (post, lexicon entry hit); with ``keep_benign`` a post
    with no hit gives one row with null category, keyword and severity.

    Columns: id, source, content, created_at_utc, category, keyword, severity.
    ``entries`` may carry a lexicon already collected (a stream fixes it at
    start-up); otherwise it is read from ``lexicon``. Columns named in
    ``carry`` pass through after the enrichment columns.
    """
    if entries is None:
        entries = lexicon_entries(lexicon)
    explode = F.explode_outer if keep_benign else F.explode
    matches = keyword_matches(lower_text(F.col("content")), entries)
    hits = posts.select(*POST_COLUMNS, *carry, explode(matches).alias("_m"))
    return hits.select(*POST_COLUMNS, "_m.category", "_m.keyword", "_m.severity", *carry)


def threats_only(enriched: DataFrame) -> DataFrame:
    """Keep enrichment rows that carry a category; benign rows drop."""
    return enriched.where(F.col("category").isNotNull())


def match_keywords(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every (post id, entry) pair where the content contains the pattern."""
    return enrich(posts, lexicon, keep_benign=False).select("id", "category", "keyword", "severity")


def hit_context(posts: DataFrame, lexicon: DataFrame, around: int = 40) -> DataFrame:
    """Each (post, entry) hit with the 0-based place of its first occurrence and
    the lower-cased text up to ``around`` characters on either side."""
    text, needle = lower_text(F.col("content")), lower_text(F.col("keyword"))
    first = F.greatest(F.col("hit_pos") - around, F.lit(0))
    length = F.col("hit_pos") + F.length(needle) + around - first
    return (
        enrich(posts, lexicon, keep_benign=False)
        .withColumn("hit_pos", F.position(needle, text) - 1)
        .select("id", "category", "keyword", "severity", "hit_pos", F.substring(text, first + 1, length).alias("snippet"))
    )


def post_match_arrays(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each post with the array of entries it hits, ordered by category,
    keyword, then severity (null first); an empty array when none hit."""
    matches = keyword_matches(lower_text(F.col("content")), lexicon_entries(lexicon))
    return posts.select("id", matches.alias("matches"))


def keyword_hit_counts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per distinct lexicon entry, the number of posts it hits (0 when none)."""
    hits = match_keywords(posts, lexicon).select("category", "keyword", "severity", F.lit(1).alias("hit"))
    entries = lexicon.select("category", F.col("pattern").alias("keyword"), "severity").distinct()
    return (
        hits.unionByName(entries.withColumn("hit", F.lit(0)))
        .groupBy("category", "keyword", "severity")
        .agg(F.sum("hit").cast("long").alias("posts_hit"))
    )


def retired_keyword_hits(enriched: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Stored hits whose (category, keyword) is no longer a lexicon entry,
    compared exactly, with their row and distinct post counts."""
    active = lexicon.select("category", F.col("pattern").alias("keyword")).distinct()
    retired = threats_only(enriched).join(active, ["category", "keyword"], "left_anti")
    return retired.groupBy("category", "keyword").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("post_count"),
    )


def audit_stored_hits(posts: DataFrame, lexicon: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids whose stored enrichment rows differ from a fresh enrichment.

    ``problem`` is 'orphaned' (no such post), 'never_enriched' (no stored row,
    not even a benign one) or 'outdated'; ``missing_hits`` and ``extra_hits``
    count the distinct hits found on one side only. Correct ids are absent.
    Both sides are counted together by id and hit, nulls included, so post
    text is not shuffled.
    """
    hit = ["id", "category", "keyword", "severity"]
    fresh = enrich(posts, lexicon).select(*hit, F.lit(True).alias("fresh"), F.lit(False).alias("stored"))
    kept = stored.select(*hit, F.lit(False).alias("fresh"), F.lit(True).alias("stored"))
    sides = fresh.unionByName(kept).groupBy(*hit).agg(F.bool_or("fresh").alias("fresh"), F.bool_or("stored").alias("stored"))
    is_hit = F.col("category").isNotNull()
    ids = sides.groupBy("id").agg(
        F.bool_or("fresh").alias("posted"),
        F.bool_or("stored").alias("enriched"),
        F.count_if(is_hit & ~F.col("stored")).alias("missing_hits"),
        F.count_if(is_hit & ~F.col("fresh")).alias("extra_hits"),
    )
    problem = (
        F.when(~F.col("posted"), "orphaned")
        .when(~F.col("enriched"), "never_enriched")
        .when(F.col("missing_hits") + F.col("extra_hits") > 0, "outdated")
    )
    return ids.select("id", problem.alias("problem"), "missing_hits", "extra_hits").where("problem IS NOT NULL")


def backtest_lexicon(posts: DataFrame, current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Daily hits per source and category under two lexicons, side by side.

    Each post is read once and matched with both.
    """

    def hits(lexicon: DataFrame, is_proposed: bool) -> Column:
        matches = keyword_matches(lower_text(F.col("content")), lexicon_entries(lexicon))
        return F.transform(matches, lambda m: F.struct(m["category"].alias("category"), F.lit(is_proposed).alias("proposed")))

    both = posts.select(
        F.to_date("created_at_utc").alias("event_date"),
        "source",
        F.inline(F.concat(hits(current, False), hits(proposed, True))),
    )
    return both.groupBy("event_date", "source", "category").agg(
        F.count_if(~F.col("proposed")).alias("current_count"), F.count_if("proposed").alias("proposed_count")
    )


BETWEEN_WORDS = r"[^\p{L}\p{M}\p{Nd}]+"


def words_of(text: Column) -> Column:
    """Distinct lower-cased words: runs of letters, marks and decimal digits."""
    # Splitting is linear in the text; regexp_extract_all copies the text for every match.
    return F.array_remove(F.array_distinct(F.split(lower_text(text), BETWEEN_WORDS)), "")


def category_word_counts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(word, category, posts): the posts that hold a word and hit a category.

    A null word stands for all posts, a null category for hits of any kind or
    none, so the totals come from the same pass.
    """
    hits = keyword_matches(lower_text(F.col("content")), lexicon_entries(lexicon))
    nothing = F.array(F.lit(None).cast("string"))
    # Matched before the words are exploded, so once per post and not once per word.
    matched = posts.select(
        F.concat(nothing, F.array_distinct(F.transform(hits, lambda m: m["category"]))).alias("categories"),
        F.concat(nothing, F.coalesce(words_of(F.col("content")), F.array().cast("array<string>"))).alias("words"),
    )
    found = matched.select("categories", F.explode("words").alias("word"))
    return found.select("word", F.explode("categories").alias("category")).groupBy("word", "category").agg(
        F.count(F.lit(1)).alias("posts")
    )


def suggest_lexicon_terms(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Words by how much more common they are among posts hitting a category.

    ``counts`` come from :func:`category_word_counts`, written to a table,
    as they are read twice. Words that the lexicon has, or that contain one
    of its patterns, are left out.
    """
    entry = F.struct("category", "posts")
    by_word = counts.groupBy("word").agg(
        F.max(F.when(F.col("category").isNull(), F.col("posts"))).alias("all_posts"),
        F.collect_list(F.when(F.col("category").isNotNull(), entry)).alias("hits"),  # one per category at most
    )
    known = lexicon.select(F.explode(words_of(F.col("pattern"))).alias("word")).distinct()
    new = by_word.where("word IS NOT NULL AND size(hits) > 0").join(known, "word", "left_anti")
    new = new.where(F.size(keyword_matches(F.col("word"), lexicon_entries(lexicon))) == 0)
    totals = by_word.where("word IS NULL").select(F.col("all_posts").alias("stored"), F.inline("hits").alias("category", "hitting"))
    lift = (F.col("category_posts") / F.col("hitting")) / (F.col("all_posts") / F.col("stored"))
    return (
        new.select("word", "all_posts", F.inline("hits").alias("category", "category_posts"))
        .join(F.broadcast(totals), "category")  # a row per category of the lexicon
        .select("category", "word", "category_posts", "all_posts", lift.alias("lift"))
    )
