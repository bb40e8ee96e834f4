"""Report jobs over the stored enrichment table, or over fresh enrichment
of the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keywatch.operators import reports
from keywatch.operators.enrichment import threats_only
from keywatch.operators.listings import FORUM_SOURCE
from keywatch.plans.enrichment import enriched_posts
from keywatch.plans.settings import AS_OF, REPORT_DAYS
from keywatch.session import use_utc
from keywatch.sources.tables import read_table


def _hit_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "hit_store", view="enriched_table")


def daily_threat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threat match rows per day, source and category of the stored enrichment."""
    return reports.daily_threat_counts(_hit_store(spark, tables_dir))


def daily_threat_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of threat rows among all stored enrichment rows per day and source."""
    return reports.daily_threat_ratio(_hit_store(spark, tables_dir), grain="row")


def daily_threat_ratio_by_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of posts with any threat per day and source, each post once."""
    return reports.daily_threat_ratio(_hit_store(spark, tables_dir), grain="post")


def latest_hit_per_category(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                            days: int = REPORT_DAYS) -> DataFrame:
    """Newest stored threat row per category within the trailing window."""
    return reports.latest_per_category(_hit_store(spark, tables_dir), as_of, days)


def threat_rows_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored enrichment rows that carry a category."""
    return threats_only(_hit_store(spark, tables_dir))


def trailing_window_hits(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                         days: int = REPORT_DAYS) -> DataFrame:
    """Stored enrichment rows created in the trailing window, benign included."""
    return reports.trailing_window(_hit_store(spark, tables_dir), as_of, days)


def daily_threat_counts_from_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily threat counts from fresh enrichment of the stored posts."""
    return reports.daily_threat_counts(enriched_posts(spark, tables_dir))


def daily_threat_ratio_from_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily threat ratio from fresh enrichment of the stored posts."""
    return reports.daily_threat_ratio(enriched_posts(spark, tables_dir), grain="row")


def latest_hit_per_category_from_posts(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                                       days: int = REPORT_DAYS) -> DataFrame:
    """Newest recent threat hit per category from fresh enrichment."""
    return reports.latest_per_category(enriched_posts(spark, tables_dir), as_of, days)


def approx_daily_threat_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct threat posts per day and source, from sketches."""
    return reports.approx_daily_threat_posts(enriched_posts(spark, tables_dir))


def approx_daily_threat_ratio_by_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of threat posts per day and source, from sketches."""
    return reports.approx_daily_threat_ratio_by_post(enriched_posts(spark, tables_dir))


def top_threat_authors(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per source, the authors with the most stored posts hitting the lexicon."""
    use_utc(spark)
    return reports.top_threat_authors(
        read_table(spark, tables_dir, "post_store"), read_table(spark, tables_dir, "threat_terms"), top
    )


def rolling_weekly_threat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hits per category with their trailing seven-day sum, from fresh
    enrichment of the stored posts."""
    return reports.rolling_weekly_threat_counts(enriched_posts(spark, tables_dir))


def severity_weighted_daily_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and sources ranked by the severity of their stored hits."""
    return reports.severity_weighted_daily_score(_hit_store(spark, tables_dir))


def hits_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forum hits per feed and day from fresh enrichment of the stored posts."""
    use_utc(spark)
    posts, lexicon = (read_table(spark, tables_dir, name) for name in ("post_store", "threat_terms"))
    return reports.hits_by_feed(posts, lexicon, FORUM_SOURCE)
