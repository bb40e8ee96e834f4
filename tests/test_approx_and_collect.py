"""Sketch-based reports against exact counts, and collectors' invariants."""

import pytest
from pyspark.sql import functions as F

from keywatch.operators.reports import approx_daily_threat_posts, approx_daily_threat_ratio_by_post
from keywatch.plans import collection
from keywatch.plans.enrichment import enriched_posts


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sketches_within_bounds(spark, tables_root, scale):
    enriched = enriched_posts(spark, f"{tables_root}/{scale}")
    exact = enriched.groupBy(F.to_date("created_at_utc").alias("event_date"), "source").agg(
        F.count_distinct(F.when(F.col("category").isNotNull(), F.col("id"))).alias("threats"),
        F.count_distinct("id").alias("posts"),
    )
    exact_rows = {(r["event_date"], r["source"]): (r["threats"], r["posts"]) for r in exact.collect()}
    estimates = {(r[0], r[1]): r[2] for r in approx_daily_threat_posts(enriched).collect()}
    assert set(estimates) == {k for k, (t, _) in exact_rows.items() if t > 0}
    for key, value in estimates.items():
        threats = exact_rows[key][0]
        assert value == threats if threats < 100 else abs(value - threats) <= 0.05 * threats
    ratios = {(r[0], r[1]): r[2] for r in approx_daily_threat_ratio_by_post(enriched).collect()}
    assert set(ratios) == set(exact_rows)
    for key, value in ratios.items():
        threats, posts = exact_rows[key]
        assert abs(value - threats / posts) <= 0.05 * threats / posts + 1e-12


def test_all_sources_is_the_sum_of_the_collectors(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.01"
    parts = [
        collection.collect_article_api(spark, tables_dir).count(),
        collection.collect_blog_archive(spark, tables_dir).count(),
        collection.collect_forum_feeds(spark, tables_dir).count(),
    ]
    assert all(parts)
    assert collection.collect_all_sources(spark, tables_dir).count() == sum(parts)


def test_collected_articles_meet_the_rules(spark, tables_root):
    rows = collection.collect_article_api(spark, f"{tables_root}/sf0.01").collect()
    assert rows and all(len(r["content"]) > 50 and r["content"].endswith("\n") for r in rows)
    assert all(r["created_at_utc"].date().isoformat() >= "2026-06-26" for r in rows)
    assert all(r["id"].startswith("articlehub__") and r["tags"] is not None for r in rows)


def test_landed_chunks_hold_every_collected_record(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.01"
    summary = collection.land_raw_chunks(spark, tables_dir)
    total = summary.agg(F.sum("n_records")).first()[0]
    assert total == collection.collect_all_sources(spark, tables_dir).count()
    assert summary.where("n_records = 0").count() == 0


def test_payload_counts_survive_the_landing_round_trip(spark, tables_root):
    from keywatch.operators.cleaning import with_event_date
    from keywatch.operators.enrichment import enrich
    from keywatch.operators.reports import daily_threat_counts
    from keywatch.plans.flows import clean_collected, payloads_to_daily_counts
    from keywatch.sources.tables import read_table

    tables_dir = f"{tables_root}/sf0.01"
    direct = daily_threat_counts(
        enrich(
            with_event_date(clean_collected(collection.collect_all_sources(spark, tables_dir))),
            read_table(spark, tables_dir, "threat_terms"),
        )
    )
    landed = payloads_to_daily_counts(spark, tables_dir)
    assert [tuple(r) for r in landed.collect()] == [tuple(r) for r in direct.collect()]
    assert landed.count() > 0
