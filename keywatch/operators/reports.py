"""Daily threat reports over enrichment rows.

Every report aggregates by UTC day with partial (map-side) aggregation, so
its shuffle carries one row per group and partition, never the post text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keywatch.functions.keywords import keyword_matches, lexicon_entries, lower_text
from keywatch.functions.times import instant_window_start, timestamp_literal
from keywatch.operators.enrichment import ENRICHED_COLUMNS, enrich, threats_only

# DataSketches HLL register count (log2). 2^14 registers: about 0.8% relative
# standard error; small sets are counted exactly in the sketch's list mode.
HLL_LG_CONFIG_K = 14


def event_date() -> Column:
    """UTC date of the creation time; a null time gives a null date."""
    return F.to_date(F.col("created_at_utc")).alias("event_date")


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 3) -> Column:
    """numerator / denominator rounded half up, computed in decimal so that
    201/400 gives 0.503, then returned as a double."""
    exact = numerator.cast("decimal(20,0)") / denominator.cast("decimal(20,0)")
    return F.round(exact, scale).cast("double")


def daily_threat_counts(enriched: DataFrame) -> DataFrame:
    """Threat match rows per (event_date, source, category); a post with two
    hits in one category counts twice. Ordered by the keys, nulls first."""
    return (
        threats_only(enriched)
        .groupBy(event_date(), "source", "category")
        .agg(F.count(F.lit(1)).alias("threat_count"))
        .orderBy(
            F.col("event_date").asc_nulls_first(),
            F.col("source").asc_nulls_first(),
            F.col("category").asc_nulls_first(),
        )
    )


SEVERITY_WEIGHTS = {"critical": 4, "high": 3, "medium": 2, "low": 1}


def severity_weighted_daily_score(enriched: DataFrame) -> DataFrame:
    """Threat match rows per (event_date, source) weighted by severity, the
    riskiest first; a null or unknown severity weighs 0."""
    weight = F.lit(0)
    for severity, value in SEVERITY_WEIGHTS.items():
        weight = F.when(F.col("severity") == F.lit(severity), F.lit(value)).otherwise(weight)
    return (
        threats_only(enriched)
        .groupBy(event_date(), "source")
        .agg(F.sum(weight).cast("long").alias("severity_score"))
        .orderBy(F.col("severity_score").desc())
    )


def hits_by_feed(posts: DataFrame, lexicon: DataFrame, source: str) -> DataFrame:
    """Hits of one source's posts per feed (their first tag) and day."""
    hits = enrich(posts.where(F.col("source") == F.lit(source)), lexicon, keep_benign=False, carry=("tags",))
    return hits.groupBy(F.get("tags", F.lit(0)).alias("feed"), event_date()).agg(
        F.count(F.lit(1)).alias("threat_count")
    )


def daily_threat_ratio(enriched: DataFrame, grain: str = "row") -> DataFrame:
    """Share of threat rows among all rows per (event_date, source).

    ``grain='row'`` counts rows, so a post with three hits counts three
    times; ``grain='post'`` counts each distinct post id once, as a threat
    when any of its rows in the group has a category.
    """
    if grain == "row":
        counts = enriched.groupBy(event_date(), "source").agg(
            F.count("category").alias("threat_count"),
            F.count(F.lit(1)).alias("total_events"),
        )
    elif grain == "post":
        # First one row per (day, source, post) with a threat flag, then
        # count: two partial aggregations instead of a distinct count.
        per_post = enriched.groupBy(event_date(), "source", "id").agg(
            F.max(F.col("category").isNotNull().cast("int")).alias("_threat")
        )
        counts = per_post.groupBy("event_date", "source").agg(
            F.sum("_threat").cast("long").alias("threat_count"),
            F.count(F.lit(1)).alias("total_events"),
        )
    else:
        raise ValueError(f"grain must be 'row' or 'post', not {grain!r}")
    return counts.select(
        "event_date",
        "source",
        "threat_count",
        "total_events",
        rounded_ratio(F.col("threat_count"), F.col("total_events")).alias("threat_ratio"),
    ).orderBy(F.col("event_date").asc_nulls_first(), F.col("source").asc_nulls_first())


def trailing_window(enriched: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Rows created at or after the instant ``as_of - days``; no upper
    bound, null times drop."""
    start = instant_window_start(as_of, days)
    return enriched.where(F.col("created_at_utc") >= timestamp_literal(start))


def latest_per_category(enriched: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The newest threat row per category within the trailing window, with
    ``rn`` = 1. Ties go to the smallest id, then keyword (code-point order).

    Written as ``row_number() ... = 1`` so that Spark plans a
    WindowGroupLimit: each partition keeps its own top row per category
    before the shuffle, so a dominant category never moves whole.
    """
    window = Window.partitionBy("category").orderBy(
        F.col("created_at_utc").desc(),
        F.col("id").asc_nulls_first(),
        F.col("keyword").asc_nulls_first(),
        # Remaining ties (repeated rows) in a fixed order, nulls first.
        F.col("severity").asc_nulls_first(),
        F.col("source").asc_nulls_first(),
        F.col("content").asc_nulls_first(),
    )
    ranked = trailing_window(threats_only(enriched), as_of, days).withColumn(
        "rn", F.row_number().over(window)
    )
    return ranked.where(F.col("rn") == 1).select(*ENRICHED_COLUMNS, "rn")


def approx_daily_threat_posts(enriched: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct posts with a hit per (event_date, source), from
    mergeable HLL sketches (exact for small groups)."""
    return (
        threats_only(enriched)
        .groupBy(event_date(), "source")
        .agg(F.hll_sketch_agg("id", lg_config_k).alias("_sketch"))
        .select(
            "event_date",
            "source",
            F.hll_sketch_estimate("_sketch").cast("double").alias("threat_posts"),
        )
    )


def approx_daily_threat_ratio_by_post(enriched: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated share of distinct posts with any hit per (event_date,
    source), unrounded; 0 for a group without hits."""
    threat_id = F.when(F.col("category").isNotNull(), F.col("id"))
    sketches = enriched.groupBy(event_date(), "source").agg(
        F.hll_sketch_agg(threat_id, lg_config_k).alias("_threats"),
        F.hll_sketch_agg("id", lg_config_k).alias("_all"),
    )
    threats = F.hll_sketch_estimate("_threats").cast("double")
    total = F.hll_sketch_estimate("_all").cast("double")
    return sketches.select(
        "event_date",
        "source",
        F.when(total > 0, threats / total).otherwise(F.lit(0.0)).alias("threat_ratio"),
    )


def top_threat_authors(posts: DataFrame, lexicon: DataFrame, top: int = 10) -> DataFrame:
    """Per source, the ``top`` authors with the most posts hitting any
    lexicon entry (ties by author name), with their total posts.

    Each post is flagged once without exploding its hits, and authors are
    aggregated before ranking, so a prolific account (a bot writing a large
    share of all posts) is reduced map-side instead of moving whole.
    """
    threat = F.size(keyword_matches(lower_text(F.col("content")), lexicon_entries(lexicon))) > 0
    flagged = posts.select("source", "author", threat.alias("_threat"))
    per_author = flagged.groupBy("source", "author").agg(
        F.count_if("_threat").alias("threat_posts"),
        F.count(F.lit(1)).alias("total_posts"),
    )
    window = Window.partitionBy("source").orderBy(
        F.col("threat_posts").desc(), F.col("author").asc_nulls_last()
    )
    return (
        per_author.where(F.col("threat_posts") > 0)
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= top)
        .select("source", "author", "threat_posts", "total_posts", "rank")
    )


def rolling_weekly_threat_counts(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Per category and day with hits: that day's hit rows and the sum over
    the trailing ``days`` calendar days (the day included).

    The window runs over daily aggregates (one row per category and day),
    never over hit rows.
    """
    daily = (
        threats_only(enriched)
        .where(F.col("created_at_utc").isNotNull())
        .groupBy(event_date(), "category")
        .agg(F.count(F.lit(1)).alias("threat_count"))
    )
    window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn("threat_count_7d", F.sum("threat_count").over(window)).orderBy(
        "category", "event_date"
    )
